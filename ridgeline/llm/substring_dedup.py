"""Removal of long word sequences that already occur earlier in the corpus.

The texts are recompressed: in each round, every word or phrase falls into a left
or a right class by its name, and a left one followed by a right one becomes a
phrase, named by its content.  Equal passages so get equal phrases inside, whatever
stands around them.  Spark counts the phrases that represent each window of words;
only windows whose phrase occurs more than once can repeat, and only these are
compared in full.

Members of a run of one word fall into one class, so they keep their own names: the
length of a run isn't visible in a window, and naming it would hide repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from ridgeline.llm.batches import MIX, mix, sequence_hash, slices, texts_of

ROUNDS = 2
LONGEST_PHRASE = 2**ROUNDS
#: Words on either side that decide where a phrase of the last round begins and ends.
CONTEXT = 2
NO_NAME = np.uint64(2**64 - 1)
LAST = 2**63 - 1
#: Bits for a number of words; a text has fewer than 2^31.
PLACE_BITS = 31


def words_of(text: str) -> list[bytes]:
    """The words of a text, as ASCII white space separates them."""
    return text.encode("utf-8").split()


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the number of words of each text."""
    words = [words_of(text) for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    return np.fromiter((xxh3_64_intdigest(w) for ws in words for w in ws), np.uint64, int(counts.sum())), counts


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``width`` values from each position on."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return pick(values[:-rest], values[rest:]) if rest else values


def phrase_names(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Names of the last round's phrases with their context, each at the position where the phrase begins."""
    names, at = words, np.arange(len(words))
    for turn in range(ROUNDS):
        left = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        first = np.flatnonzero(left[:-1] & ~left[1:] & (docs[at[:-1]] == docs[at[1:]]))
        names, keep = names.copy(), np.ones(len(names), bool)
        names[first] = mix(names[first] * MIX + names[first + 1])
        keep[first + 1] = False
        names, at = names[keep], at[keep]
    ends = np.append(at[1:], len(words))
    inside = (at >= CONTEXT) & (ends + CONTEXT <= len(words))
    names, at, ends = names[inside], at[inside], ends[inside]
    inside = docs[at - CONTEXT] == docs[ends + CONTEXT - 1]
    names, at, ends = names[inside], at[inside], ends[inside]
    for k in range(CONTEXT):
        names = mix(mix(names * MIX + words[at - 1 - k]) * MIX + words[ends + k])
    out = np.full(len(words), NO_NAME)
    out[at] = np.clip(names, np.uint64(1), NO_NAME - np.uint64(1))
    return out


def window_names(words: np.ndarray, docs: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of each window of ``min_words`` words in one text, the name that represents it, and where those names stand.

    The smallest phrase name inside represents a window.  It depends on the words of the window alone.
    """
    if len(words) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    names = phrase_names(words, docs)
    width = min_words - 2 * CONTEXT - LONGEST_PHRASE + 1
    best = _slide(names[CONTEXT:], width, np.minimum)[: len(words) - min_words + 1]
    whole = docs[: len(best)] == docs[min_words - 1 :]
    chosen = np.zeros(len(words) + width - 1, np.uint64)
    chosen[CONTEXT + width - 1 :][: len(best)] = np.where(whole, best, np.uint64(0))
    used = np.flatnonzero(_slide(chosen, width, np.maximum) == names)
    starts = np.flatnonzero(whole)
    return starts, best[starts], used


def _name_phrases(text: str, min_words: int):
    """Rows of (name, a text that has it, how often it occurs) for each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words, counts = _word_hashes(texts_of(batch, text))
            docs = np.repeat(np.arange(len(counts)), counts)
            _, _, used = window_names(words, docs, min_words)
            names, where, copies = np.unique(phrase_names(words, docs)[used], return_index=True, return_counts=True)
            rows = batch.column("_row").to_numpy()[docs[used[where]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(rows), pa.array(copies)], ["name", "_row", "copies"]
            )

    return run


def _possible_repeats(text: str, min_words: int):
    """Rows for all windows that can occur twice: the first of each content in a slice, and the later ones as runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words, counts = _word_hashes(texts_of(batch, text))
            docs = np.repeat(np.arange(len(counts)), counts)
            starts, names, _ = window_names(words, docs, min_words)
            single = batch.column("_single").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = starts[~np.isin(names.view(np.int64), single)]
            content = sequence_hash(words, starts, min_words)
            doc = docs[starts]
            place = starts - (counts.cumsum() - counts)[doc]
            spot, row = (batch.column(c).to_numpy()[doc] for c in ("_spot", "_row"))

            order = np.lexsort((place, spot, content))
            new = np.ones(len(order), bool)
            new[1:] = np.diff(content[order]) != 0
            first = order[np.flatnonzero(new)[new.cumsum() - 1]] if len(order) else order
            later = np.zeros(len(order), bool)
            later[order] = (spot[order] != spot[first]) | (place[order] != place[first])

            again = np.flatnonzero(later)
            begins = np.ones(len(again), bool)
            begins[1:] = (np.diff(starts[again]) != 1) | (np.diff(doc[again]) != 0)
            begins = np.flatnonzero(begins)
            runs = again[begins]
            lengths = np.diff(np.append(begins, len(again)))
            once = np.flatnonzero(~later)
            both = np.concatenate([once, runs])
            spread = np.concatenate([content[once], mix(row[runs].view(np.uint64) + place[runs].view(np.uint64))])
            windows = np.concatenate([np.ones(len(once), np.int64), lengths])
            # The content's last bit says whether the row is a later one; the place holds the start before the length.
            content = (spread & ~np.uint64(1)) | (np.arange(len(both)) >= len(once)).astype(np.uint64)
            columns = [row[both], spot[both], content.view(np.int64), (place[both] << PLACE_BITS) | windows]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["_row", "_spot", "content", "place"])

    return run


def _cut(text: str, min_words: int, names: list[str]):
    """Take the covered words out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            kept_texts, totals, removed = [], [], []
            for one, spans in zip(texts_of(batch, text), batch.column("_spans").to_pylist()):
                words = words_of(one)
                totals.append(len(words))
                if spans:
                    change = np.zeros(len(words) + 1, np.int64)
                    places = np.array(spans, np.int64)
                    begin, windows = places >> PLACE_BITS, places & (2**PLACE_BITS - 1)
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + windows + min_words - 1, -1)
                    words = [w for w, covered in zip(words, change.cumsum().tolist()) if not covered]
                removed.append(totals[-1] - len(words))
                kept_texts.append(b" ".join(words).decode("utf-8"))
            made = [pa.array(kept_texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), *made], [*names, "kept_text", "n_words", "n_removed"]
            )

    return run


def remove_repeats(documents: DataFrame, min_words: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Remove each word covered by a window of ``min_words`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.  Words are what ASCII
    white space separates.  Windows are judged on the input, not on what is left.  Returns all input
    columns and ``kept_text`` (the words left, joined by one space), ``n_words`` and ``n_removed``; input
    columns of these names are replaced.  Names that begin with an underscore are the operator's own.

    A null text has no words.  A null id counts as the largest one.  Rows that share an id hold the same
    place, so neither repeats the other at the same position: exact copies of a row are all kept.

    A text crosses the network once, beside its phrases that occur only once.  What is compared in full
    has been reduced to one row for each content and slice of texts, so a passage that very many
    documents share doesn't pile up in one task.
    """
    if min_words < 2 * CONTEXT + 2 * LONGEST_PHRASE - 1:
        raise ValueError("min_words is too small for a whole phrase to lie in every window")
    documents = documents.drop("kept_text", "n_words", "n_removed")
    rows = documents.select(
        "*",
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("_spot"),
        F.xxhash64(doc_id, text).alias("_row"),
    )
    dealt = rows.repartition("_row")
    single = (
        rows.select("_row", text)
        .mapInArrow(_name_phrases(text, min_words), "name long, _row long, copies long")
        .groupBy("name")
        .agg(F.sum("copies").alias("copies"), F.min("_row").alias("_row"))
        .where("copies = 1")
        .groupBy("_row")
        .agg(F.collect_list("name").alias("_single"))
    )
    windows = (
        # With all columns, so that both joins read the same exchange of the texts.
        dealt.join(single, "_row", "left").mapInArrow(
            _possible_repeats(text, min_words),
            # Few and dense columns: there may be a row for every third word of the corpus.
            "_row long, _spot long, content long, place long",
        )
    )
    place = F.struct("_spot", "place")
    spans = (
        windows.withColumn("first", F.min(place).over(Window.partitionBy("content")))
        .where((F.col("content").bitwiseAND(1) == 1) | (place > F.col("first")))
        .groupBy("_row")
        # As plain numbers, since lists of structs take several times the space in the exchange.
        .agg(F.collect_list("place").alias("_spans"))
    )
    fields = StructType([*documents.schema.fields]).add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    return dealt.join(spans, "_row", "left").mapInArrow(_cut(text, min_words, documents.columns), fields)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of each document, how many words of earlier passages left it, and a digest of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    )
