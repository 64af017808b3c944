"""Exact encoding and decoding with a word-level BPE vocabulary, over whole corpora.

Texts split into words once; each word's ids come from a cache, from a lexicon of
the corpus's frequent words, or from merging its letters.  The results equal those of
the ``tokenizers`` library for vocabularies of this kind: lower-cased text, white
space dropped, word ends marked by ``</w>``.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridgeline.llm.batches import append_columns, slices, texts_of
from ridgeline.llm.lexicon import Lexicon, compile_lexicon

TOKENIZER = "word_bpe_49k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: ``str.split`` also splits at these, which aren't white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACES = regex.compile(r"\p{White_Space}+")
WORD_END = "</w>"
CACHE_WORDS = 400_000
#: Longer words are merged by the library, whose time grows less with the length.
LONG_WORD = 100


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(byte) if byte in visible else chr(next(hidden)) for byte in range(256)]


class WordEncoder:
    """Encodes texts with the vocabulary in ``source``, the text of a tokenizer file."""

    def __init__(self, source: str, lexicon: Lexicon | None = None, cache_words: int = CACHE_WORDS):
        self.source, self.cache_words = source, cache_words
        parsed = json.loads(source)
        self.ids: dict[str, int] = parsed["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.tokens = {i: token for token, i in (self.ids | self.special).items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(parsed["model"]["merges"])}
        self.letters = byte_letters()
        self.marked = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.lexicon = lexicon
        self.cache: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.library = None

    def words(self, text: str) -> list[str]:
        """The normalised words of a text, as white space separates them.  Special tokens stay as they are."""
        if "<|" in text and self.marked.search(text):
            words, at = [], 0
            for found in self.marked.finditer(text):
                words += [*self.words(text[at : found.start()]), found[0]]
                at = found.end()
            return words + self.words(text[at:])
        if not text.isascii():
            # Lower-casing letter by letter knows no final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if any(mark in text for mark in SEPARATORS):
            return [word for word in SPACES.split(text) if word]
        return text.split()

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece: its letters, merged in the order of the vocabulary's merges."""
        if piece.isascii() and piece.isalpha():
            parts = list(piece)
        else:
            parts = [self.letters[byte] for byte in piece.encode("utf-8")]
        if len(parts) > LONG_WORD:
            if self.library is None:
                from tokenizers import Tokenizer

                self.library = Tokenizer.from_str(self.source)
            return [token.id for token in self.library.model.tokenize("".join(parts))]
        parts[-1] += WORD_END
        rank, none = self.ranks.get, len(self.ranks)
        found = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while found and (best := min(found)) < none:
            at = found.index(best)
            parts[at] += parts.pop(at + 1)
            # Only the pairs beside the merged one change.
            del found[at]
            if at:
                found[at - 1] = rank((parts[at - 1], parts[at]), none)
            if at < len(found):
                found[at] = rank((parts[at], parts[at + 1]), none)
        return [self.ids[part] for part in parts if part in self.ids]

    def encode_words(self, words: Iterable[str]) -> None:
        """Make sure that the cache holds these words, as little-endian 32-bit ids."""
        new = list(set(words).difference(self.cache))
        if len(self.cache) + len(new) > self.cache_words:
            self.cache.clear()
            new = list(set(words))
        pieces = self.pieces
        if len(pieces) > self.cache_words:
            pieces.clear()
        known = self.lexicon.find(new) if self.lexicon else [None] * len(new)
        for word, ids in zip(new, known):
            if ids is None:
                if word in self.special:
                    ids = [self.special[word]]
                else:
                    # Most words are letters alone, or letters and one mark.
                    if word.isalpha():
                        parts = [word]
                    elif word[:-1].isalpha() and word[-1] in ",.":
                        parts = [word[:-1], word[-1]]
                    else:
                        parts = PIECES.findall(word)
                    for part in parts:
                        if part not in pieces:
                            pieces[part] = array("i", self.merge(part)).tobytes()
                    self.cache[word] = b"".join([pieces[part] for part in parts])
                    continue
            self.cache[word] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        split = [self.words(text) for text in texts]
        self.encode_words({word for words in split for word in words})
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids, joined by spaces, as the library decodes a vocabulary without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


# One encoder for each vocabulary and lexicon in a worker process, so that its cache outlives a task.
_encoders: dict[tuple[int, str | None, int], WordEncoder] = {}


def shared_encoder(source: str, lexicon_file: str | None = None, cache_words: int = CACHE_WORDS) -> WordEncoder:
    """This process's encoder for a tokenizer file's text and a lexicon that ``SparkFiles`` holds."""
    key = hash(source), lexicon_file, cache_words
    if key not in _encoders:
        _encoders.clear()
        lexicon = Lexicon(_map_arrays(SparkFiles.get(lexicon_file))) if lexicon_file else None
        _encoders[key] = WordEncoder(source, lexicon, cache_words)
    return _encoders[key]


def read_tokenizer(tokenizer_dir: str | None = None, name: str = TOKENIZER) -> str:
    """The text of a tokenizer file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _map_arrays(path: str) -> dict[str, np.ndarray]:
    """Map the arrays of a lexicon file into memory: a first line names their types and sizes, the rest is data."""
    with open(path, "rb") as file:
        head = json.loads(file.readline())
        at = file.tell()
    arrays = {}
    for name, kind, size in head:
        arrays[name] = np.memmap(path, kind, "r", at, (size,)) if size else np.empty(0, kind)
        at += np.dtype(kind).itemsize * size
    return arrays


def frequent_words(documents: DataFrame, source: str, max_words: int, text: str = "text") -> list[str]:
    """The ``max_words`` most frequent words of all texts, ties in the order of the words."""
    tokenizer = documents.sparkSession.sparkContext.broadcast(source)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = shared_encoder(tokenizer.value), Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in slices(batches, text):
            for one in texts_of(batch, text):
                counts.update(encoder.words(one))
            if len(counts) > CACHE_WORDS:
                yield rows()
                counts.clear()
        yield rows()

    counts = documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in counts.orderBy(F.desc("n"), "word").limit(max_words).collect()]


def publish_lexicon(spark: SparkSession, words: list[str], source: str) -> str:
    """Compile words with their ids, hand the file to all executors, and return the name it has there."""
    encoder = WordEncoder(source)
    entries = {word: np.frombuffer(ids, np.int32) for word, ids in zip(words, encoder.encode(words))}
    arrays = compile_lexicon(entries)
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="ridgeline-"), name)
    with open(path, "wb") as file:
        file.write(json.dumps([(k, v.dtype.str, len(v)) for k, v in arrays.items()]).encode() + b"\n")
        for values in arrays.values():
            file.write(values.tobytes())
    spark.sparkContext.addFile(path)
    return name


def encode_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, lexicon_words: int = 50_000, text: str = "text"
) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded``, the text that these ids decode to, to every document.

    The ``lexicon_words`` most frequent words of all texts are compiled into a lexicon first; all other
    words are merged when they are met.  A null or empty text has no ids and decodes to an empty text.
    """
    spark, source = documents.sparkSession, read_tokenizer(tokenizer_dir)
    lexicon = publish_lexicon(spark, frequent_words(documents, source, lexicon_words, text), source)
    tokenizer = spark.sparkContext.broadcast(source)

    def encode(texts: list[str]):
        encoder = shared_encoder(tokenizer.value, lexicon)
        ids = [np.frombuffer(data, np.int32) for data in encoder.encode(texts)]
        return ids, [encoder.decode(one.tolist()) for one in ids]

    return append_columns(documents, text, "ids array<int>, decoded string", encode)


def round_trip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the number of its tokens, and digests of its ids and of the text they decode to."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(documents).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
