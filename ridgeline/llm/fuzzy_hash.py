"""Context-triggered piecewise hashes: fingerprints that stay alike when part of a text changes.

A rolling hash of a few bytes ends a chunk wherever it has a certain form, so
boundaries move with the text.  Each chunk gives one letter.  The block size doubles
until a text has at most ``LETTERS`` chunks; a fingerprint holds the letters for that
size and the next one, so texts of up to twice the size can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ridgeline.llm.batches import MIX, mix, slices, texts_of
from ridgeline.plans.lineage import checkpoint

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
LETTER = np.frombuffer(ALPHABET.encode(), np.uint8)
LETTERS = 96
ROLLING = 7
#: Letters in a row that two signatures must share to be alike at all; half of a short one will do.
COMMON = 4


def fingerprint(text: str) -> str:
    """``exponent:signature:signature at the next exponent``; blocks have about 2 ** exponent bytes."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8).astype(np.uint64)
    if not len(data):
        return "0::"
    padded = np.concatenate([np.zeros(ROLLING - 1, np.uint64), data + np.uint64(1)])
    rolled = np.zeros(len(data), np.uint64)
    for k in range(ROLLING):
        rolled = rolled * MIX + padded[k : k + len(data)]
    rolled = mix(rolled)
    exponent, ends = 0, np.arange(len(data))
    while len(ends) > LETTERS:
        exponent += 1
        ends = ends[(rolled[ends] >> np.uint64(exponent - 1)) & np.uint64(1) == 1]
    further = ends[(rolled[ends] >> np.uint64(exponent)) & np.uint64(1) == 1]
    return f"{exponent}:{_signature(rolled, ends)}:{_signature(rolled, further)}"


def _signature(rolled: np.ndarray, ends: np.ndarray) -> str:
    """One letter for the content of each chunk; what follows the last end is a chunk too."""
    begins = np.append(0, ends + 1)
    sums = np.add.reduceat(rolled, begins[begins < len(rolled)])
    return LETTER[(mix(sums) & np.uint64(63)).astype(np.int64)].tobytes().decode()


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1, by the edit distance of signatures at the same block size."""
    if one == other:
        return 1.0
    (a, a1, a2), (b, b1, b2) = one.split(":"), other.split(":")
    a, b = int(a), int(b)
    if a == b:
        return max(_alike(a1, b1), _alike(a2, b2))
    return _alike(a2, b1) if a + 1 == b else _alike(a1, b2) if b + 1 == a else 0.0


def _alike(one: str, other: str) -> float:
    """1 less the insertions and deletions between two signatures, as a part of their length."""
    run = min(COMMON, (len(one) + 1) // 2, (len(other) + 1) // 2)
    if not run or {one[k : k + run] for k in range(len(one) - run + 1)}.isdisjoint(
        other[k : k + run] for k in range(len(other) - run + 1)
    ):
        return 0.0
    # The longest common subsequence, one bit for each letter of the first signature.
    where: dict[str, int] = {}
    for k, letter in enumerate(one):
        where[letter] = where.get(letter, 0) | 1 << k
    full = (1 << len(one)) - 1
    row = full
    for letter in other:
        match = row & where.get(letter, 0)
        row = (row + match) | (row - match)
    return 2 * (full & ~row).bit_count() / (len(one) + len(other))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of the following text."""
    part = len(text) // 4
    return text[: len(text) - part] + following[:part]


FIELDS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(doc_id: int | None, text: str, own: str, following: str, next_own: str) -> tuple:
    """A result row for a document and the one that follows it."""
    changed = edited(text, following)
    print_ = fingerprint(changed)
    digest = hashlib.sha256(changed.encode("utf-8")).hexdigest()
    return doc_id, len(text), digest, own, print_, likeness(own, print_), likeness(own, next_own)


def compare_neighbours(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprint every whole text and an edited form of it, and compare it with that form and the next text.

    Texts follow each other by ``doc_id`` (nulls first, equal ids by text); the first follows the last.
    The edited form has its last quarter replaced by the beginning of the next text.  Returns the columns of
    ``FIELDS``.  A null text is an empty one.

    Texts are sorted into ranges, and each range is read once in order.  Its first and last text wait for
    the ranges beside it, as two rows for each range.
    """
    schema = f"{FIELDS}, part int, side string, text string"
    arrow = documents.sparkSession.createDataFrame([], schema).toArrow().schema

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[] for _ in arrow]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in slices(batches, text):
            found = []
            for one_id, one in zip(batch.column(doc_id).to_pylist(), texts_of(batch, text)):
                own = fingerprint(one)
                if last is None:
                    found.append((one_id, *[None] * 6, part, "first", one))
                else:
                    found.append((*_compared(*last, one, own), None, None, None))
                last = one_id, one, own
            yield rows(found)
        if last:
            yield rows([(last[0], *[None] * 6, part, "last", last[1])])

    ordered = documents.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id, text)
    parts = checkpoint(ordered.mapInArrow(run, schema))
    edges = parts.where("side is not null")
    by_part = Window.orderBy("part")
    firsts = edges.where("side = 'first'").select("part", F.col("text").alias("following"))
    # The first text of the next range; after the last range, that of the first one.
    ring = firsts.select(
        F.coalesce(F.lag("part").over(by_part), F.max("part").over(Window.partitionBy())).alias("part"), "following"
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (*_compared(i, one, fingerprint(one), after, fingerprint(after)), None, None, None)
                for i, one, after in zip(
                    batch.column("doc_id").to_pylist(), texts_of(batch, "text"), texts_of(batch, "following")
                )
            ]
            yield rows(found)

    closed = edges.where("side = 'last'").join(ring, "part").select("doc_id", "text", "following").mapInArrow(join, schema)
    return parts.where("side is null").union(closed).drop("part", "side", "text")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and how alike it is to an edited form and to the next document."""
    return compare_neighbours(spark.read.parquet(f"{tables_dir}/documents.parquet"))
