"""Benchmark decontamination: find and remove what training documents share with test items.

The word windows of all test items form a broadcast hash set.  Every window of a document
is hashed and looked up there, and each hit is verified by comparing the words themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from ridgeline.llm.batches import mix, slices
from ridgeline.plans.lineage import checkpoint

WINDOW = 10
#: Characters of item text whose windows are broadcast at once, about 100 MB; more text takes more passes.
PART_CHARS = 16_000_000
#: Letters that are hashed at once.
PIECE = 1_000_000

#: A word is a run of digits, basic letters and all characters beyond ASCII.  In UTF-8, their bytes tell.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (_BYTES >= 128) | np.char.isalnum([chr(b) for b in _BYTES])
_RANDOM = mix(_BYTES.astype(np.uint64) + np.uint64(1))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[first:last]``, in order, for each pair of positions."""
    size = 1 << len(values).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(size, _BASE)[: len(values)], out=sums[1:])
    return mix((sums[last] - sums[first]) * _powers(size, _INVERSE)[first])


class Words(NamedTuple):
    """The lower-cased words of a column of texts: ``text[begin:end]`` each, with its row and a hash."""

    text: bytes
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hashes: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """The first word of each run of ``length`` words in one text."""
        first = np.arange(len(self.row) - length + 1)
        return first[self.row[first] == self.row[first + length - 1]]

    def window(self, first: int, length: int) -> bytes:
        return self.text[self.begin[first] : self.end[first + length - 1]]


def split_words(texts: pa.Array) -> Words:
    """Cut texts into words; a null has none.  Between two words of a text, one space is left."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    # A word ends before another byte and where its text ends.
    follows = np.append(False, inside[:-1])[: len(data)]
    follows[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = inside & ~follows
    kept = inside | follows
    text = np.where(inside, _LOWER[data], np.uint8(32))[kept]
    begin = np.flatnonzero(starts[kept])
    ends = inside & ~np.append(follows[1:] & inside[1:], False)[: len(data)]
    end = np.flatnonzero(ends[kept]) + 1
    row = np.searchsorted(offsets, np.flatnonzero(starts), "right") - 1
    pieces = [np.zeros(0, np.uint64)]
    at = 0
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(end, begin[at] + PIECE)))
        letters = _RANDOM[text[begin[at] : end[to - 1]]]
        pieces.append(span_hashes(letters, begin[at:to] - begin[at], end[at:to] - begin[at]))
        at = to
    return Words(text.tobytes(), begin, end, row, np.concatenate(pieces))


class Windows(NamedTuple):
    """Distinct windows of ``length`` words, by rising hash, and the numbers of the items that hold them."""

    length: int
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    items_from: np.ndarray
    items: np.ndarray
    seen: np.ndarray


def index_windows(words: Words, length: int, first: np.ndarray) -> Windows:
    """The windows that begin at the words ``first``; equal ones are one window."""
    hashes = span_hashes(words.hashes, first, first + length)
    order = np.argsort(hashes, kind="stable")
    first, hashes = first[order], hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    for k in np.flatnonzero(~new):
        new[k] = words.window(first[k], length) != words.window(first[k - 1], length)
    at = np.flatnonzero(new)
    bits = max(10, len(at).bit_length() + 4)
    seen = np.zeros(1 << bits, bool)
    seen[hashes >> np.uint64(64 - bits)] = True
    begin, end = words.begin[first[at]], words.end[first[at] + length - 1]
    return Windows(length, hashes[at], begin, end, np.append(at, len(first)), words.row[first].astype(np.int32), seen)


def index_items(texts: list[str], window: int = WINDOW) -> tuple[bytes, list[tuple]]:
    """The items' words, and their windows by length: an item of fewer than ``window`` words is one window."""
    if not texts:
        return b"", []
    words = split_words(pa.array(texts, pa.string()))
    counts = np.bincount(words.row, minlength=len(texts))
    found = []
    for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        first = words.windows(length)
        if length < window:
            first = first[counts[words.row[first]] == length]
        found.append(tuple(index_windows(words, length, first)))
    return words.text, found


def _scan(texts: pa.Array, item_text: bytes, indexes: list[tuple]) -> tuple[np.ndarray, dict, dict]:
    """The number of words of each text, and for texts with hits the positions of hit words and the items."""
    words = split_words(texts)
    counts = np.bincount(words.row, minlength=len(texts))
    hits, items = defaultdict(set), defaultdict(set)
    for fields in indexes:
        known = Windows(*fields)
        first = words.windows(known.length)
        hashes = span_hashes(words.hashes, first, first + known.length)
        maybe = np.flatnonzero(known.seen[hashes >> np.uint64(65 - len(known.seen).bit_length())])
        low = np.searchsorted(known.hashes, hashes[maybe])
        high = np.searchsorted(known.hashes, hashes[maybe], "right")
        for k in np.flatnonzero(high > low):
            at = int(first[maybe[k]])
            text, row = words.window(at, known.length), int(words.row[at])
            for n in range(low[k], high[k]):
                if text == item_text[known.begin[n] : known.end[n]]:
                    hits[row].update(range(at, at + known.length))
                    items[row].update(known.items[known.items_from[n] : known.items_from[n + 1]].tolist())
    firsts = np.append(0, np.cumsum(counts))
    return counts, {row: [at - int(firsts[row]) for at in found] for row, found in hits.items()}, items


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` to documents.

    ``hit_words`` holds the positions, from 0 and ascending, of all words inside any occurrence of ``window``
    consecutive words of a benchmark item, whatever their case (A-Z only) and the signs between them.  An item
    of fewer words counts as a whole.  ``items`` are the ids, as sorted strings, of the items found.  Texts that
    are null or have no words have no hits.  Words of an item without an id are hit, but it isn't listed.
    Repeated items count once.  Input columns with these three names are replaced.

    Documents are read once and never shuffled while the item texts fit into one broadcast of ``PART_CHARS``
    characters.  Beyond that, each further part of the items takes one more pass over the documents.
    """
    asked = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    asked = asked.where("text is not null").distinct()
    total = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // PART_CHARS))
    added = StructType.fromDDL("n_words long, hit_words array<int>, items array<string>")
    names = [c for c in docs.columns if c not in added.names or c == text]
    out = docs.select(names)
    schema = StructType([*(f for f in out.schema.fields if f.name not in added.names), *added.fields])
    arrow = docs.sparkSession.createDataFrame([], added).toArrow().schema
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toPandas()
        known = docs.sparkSession.sparkContext.broadcast((own["id"].tolist(), *index_items(own["text"].tolist(), window)))

        def run(batches: Iterator[pa.RecordBatch], known=known, again=part > 0) -> Iterator[pa.RecordBatch]:
            ids, item_words, indexes = known.value
            for batch in slices(batches, text):
                counts, hits, items = _scan(batch.column(text), item_words, indexes)
                hit = [hits.get(row, []) for row in range(len(counts))]
                found = [[ids[k] for k in items.get(row, ()) if ids[k] is not None] for row in range(len(counts))]
                if again:
                    hit = [a + b for a, b in zip(hit, batch.column("hit_words").to_pylist())]
                    found = [a + b for a, b in zip(found, batch.column("items").to_pylist())]
                made = [counts, [sorted(set(h)) for h in hit], [sorted(set(f)) for f in found]]
                kept = [n for n in batch.schema.names if n not in added.names]
                columns = [*map(batch.column, kept), *(pa.array(v, f.type) for v, f in zip(made, arrow))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *arrow.names])

        out = out.mapInArrow(run, schema)
        if part + 1 < parts:
            out = checkpoint(out)
    return out


@F.pandas_udf(StringType())
def _without(texts: pd.Series, hits: pd.Series) -> pd.Series:
    def cut(text: str, hit: np.ndarray) -> str:
        words, hit, kept, at = list(WORD.finditer(text)), set(hit), [], 0
        for n, word in enumerate(words):
            if n in hit:
                if n - 1 not in hit:
                    kept.append(text[at : word.start()])
                at = word.end()
        return "".join(kept) + text[at:]

    return pd.Series([cut(t or "", h) for t, h in zip(texts, hits)], dtype=object)


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", whole: bool = False, **options
) -> DataFrame:
    """Remove what documents share with benchmark items: the passages, or with ``whole`` the documents.

    A passage goes from its first hit word to its last.  Documents without hits stay as they are.
    For ``options`` and the three columns that are added, see ``mark_contamination``.
    """
    marked = mark_contamination(docs, benchmark, text, **options)
    if whole:
        return marked.where(F.size("hit_words") == 0)
    return marked.withColumn(text, F.when(F.size("hit_words") > 0, _without(text, "hit_words")).otherwise(F.col(text)))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words occur in benchmark items, and in which."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
