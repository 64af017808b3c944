"""Helpers that the text operators share: Arrow batches in memory-sized slices, and vectorised hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE_CHARS = 2_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str, chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``chars`` characters of ``column``, so that working arrays stay small.

    A single longer text makes a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = lengths.astype(np.int64).cumsum() // chars
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for first, last in zip(edges, edges[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column; a null is an empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def append_columns(
    df: DataFrame, text: str, fields: str, function: Callable[[list[str]], Sequence[Sequence]]
) -> DataFrame:
    """Add columns computed from a text column, slice by slice.

    ``fields`` names and types them, as in ``"score double, hits int"``.  ``function`` takes a list of texts
    (a null as an empty one) and returns one sequence for each field.  All other columns pass unchanged;
    input columns that have a new column's name are replaced.
    """
    added = StructType.fromDDL(fields)
    kept = df.drop(*added.names)
    arrow = df.sparkSession.createDataFrame([], added).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            made = [pa.array(v, f.type) for v, f in zip(function(texts_of(batch, text)), arrow)]
            names = [name for name in batch.schema.names if name in kept_names]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *made], [*names, *arrow.names])

    kept_names = kept.columns
    source = df if text in added.names else kept
    return source.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any bit of the result can be used alone."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hash(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` word hashes from each start, in order."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = mix(out * MIX + words[starts + k])
    return out
