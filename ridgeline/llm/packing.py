"""Packing of token documents into training sequences of a fixed length.

Documents are placed online by the sum-of-squares rule: of all open windows that have
room, and a new one, the document goes where the sum of squared counts of partly
filled windows, by fill level, stays smallest.  No level then collects many windows,
and a document of any length finds one that it fills.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridgeline.llm.batches import slices, texts_of
from ridgeline.llm.word_bpe import read_tokenizer, shared_encoder

END_ID = 2
#: Words that a worker remembers.  Without a lexicon, each one it forgets is merged again.
CACHE_WORDS = 800_000
ID_BYTES = 4


@dataclass(frozen=True, slots=True)
class Piece:
    """Consecutive ids of one document."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        first, rest = self.ids[: at * ID_BYTES], self.ids[at * ID_BYTES :]
        return replace(self, ids=first), replace(self, start=self.start + at, ids=rest)


class Packer:
    """Open windows by fill level."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece of at most one window into the best window; return that window if it is full now."""
        size = len(piece)
        # By a window's level now: the windows there, and those at the level it would reach.
        before, after = self.counts[: self.window + 1 - size], self.counts[size:]
        # One window less at the one level and one more at the other change the squares by this much.
        change = 2 * (after - before) + 2
        # A full window no longer counts, and a new one only adds.
        change[-1] = 1 - 2 * before[-1]
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * after[0] + 1 if len(after) > 1 else 0
        level = len(change) - 1 - int(change[::-1].argmin())
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.counts[level + size] += 1
        self.open.setdefault(level + size, []).append(pieces)
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """Join what is left in open windows to full ones, and the remainder to powers of two, which need no padding."""
        pieces = [piece for windows in self.open.values() for window in windows for piece in window]
        left = sum(map(len, pieces))
        pieces.reverse()
        while left:
            room = min(self.window, 1 << (left.bit_length() - 1)) if left < self.window else self.window
            left -= room
            window = []
            while room:
                piece = pieces.pop()
                if len(piece) > room:
                    piece, more = piece.cut(room)
                    pieces.append(more)
                window.append(piece)
                room -= len(piece)
            yield window


def pack(documents: Iterable[tuple[int | None, bytes]], window: int) -> Iterator[list[Piece]]:
    """Pack documents, given as id and 32-bit token ids, into sequences of at most ``window`` ids."""
    packer = Packer(window)
    for doc_id, ids in documents:
        piece = Piece(doc_id, 0, ids, len(ids) // ID_BYTES)
        while len(piece) > window:
            full, piece = piece.cut(window)
            yield [full]
        if len(piece) and (done := packer.place(piece)):
            yield done
    yield from packer.rest()


def pack_documents(
    documents: DataFrame,
    window: int = 4096,
    tokenizer_dir: str | None = None,
    with_ids: bool = True,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Encode all documents, end each with id 2, and pack them into sequences of at most ``window`` ids.

    Returns one row for each piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset``
    (in the sequence) and, unless ``with_ids`` is off, ``ids``.  A null or empty text is the end id alone;
    a null or repeated doc_id stays as it is.

    Each partition is packed on its own, without a shuffle; documents longer than a window are cut, and
    the windows still open at the end are joined, so no sequence needs padding but at a power of two.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_dir))
    end = np.array([END_ID], np.int32).tobytes()
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema = StructType.fromDDL(fields + ", ids array<int>" * with_ids)

    def rows(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        columns = [[] for _ in schema.names]
        for number, pieces in sequences:
            offset = 0
            for piece in pieces:
                row = (piece.doc_id, piece.start, len(piece), zlib.crc32(piece.ids), piece.doc_tokens, number, offset)
                for column, value in zip(columns, row):
                    column.append(value)
                if with_ids:
                    columns[-1].append(np.frombuffer(piece.ids, np.int32))
                offset += len(piece)
        kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value, cache_words=CACHE_WORDS)

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in slices(batches, text):
                for one, ids in zip(batch.column(doc_id).to_pylist(), encoder.encode(texts_of(batch, text))):
                    yield one, ids + end

        # The task's partition makes the numbers unique, whichever attempt of it succeeds.
        number, ready = TaskContext.get().partitionId() << 33, []
        for pieces in pack(encoded(), window):
            ready.append((number, pieces))
            number += 1
            if len(ready) == 500:
                yield rows(ready)
                ready = []
        yield rows(ready)

    return documents.select(doc_id, text).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of gapless sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_ids=False)
