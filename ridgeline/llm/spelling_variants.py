"""Spelling variants: words that one edit connects, found with k-d trees over letter counts.

A replaced letter changes a word's letter counts by one up and one down, an inserted one
by one up.  So the near words of a word lie in a small box around its counts, among words
of its own length and of the next.  For each length, a tree fitted on a sample splits the
vocabulary into leaves, and a word is sent to the leaves whose boxes its own box touches.
There a second tree narrows the search down, and the order of the letters decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ridgeline.llm.batches import slices, texts_of
from ridgeline.plans.lineage import checkpoint

#: Letters are counted by code point modulo this number, which keeps Latin letters apart.
COUNTERS = 159
#: Words from which the splits of the vocabulary are fitted, at most; every word is searched.
SAMPLE = 50_000
#: Words in a leaf of the vocabulary, about, and at most in one block of a leaf.
LEAF, BLOCK = 4_000, 16_000
#: Words in a leaf of the tree within a block.
INNER = 128
#: Letters that are compared at once.
LETTERS = 4_000_000
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000


def count_words(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5) -> DataFrame:
    """The words of at least ``letters`` letters that occur ``least`` times in all texts: ``word``, ``n``.

    Words are runs of basic and Latin-1 letters, with A-Z in lower case.  Null texts have none.
    """

    run_of_letters = re.compile(f"[A-Za-zÀ-ÿ]{{{letters},}}")

    def rows(found: Counter) -> pa.RecordBatch:
        columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in slices(batches, text):
            for one in texts_of(batch, text):
                # Bytes, as their lower() leaves all but A-Z alone.
                found.update(run_of_letters.findall(one.encode().lower().decode()))
            if len(found) > COUNTED:
                yield rows(found)
                found = Counter()
        yield rows(found)

    counted = docs.select(text).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts for each word; counts above 255 are 255, which only brings words closer."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % COUNTERS
    cells = np.repeat(np.arange(len(words)), lengths) * COUNTERS + codes
    if len(codes) < 50 * len(words) + 1_000:
        return np.minimum(np.bincount(cells, minlength=len(words) * COUNTERS), 255).reshape(-1, COUNTERS).astype(np.uint8)
    cells, counts = np.unique(cells, return_counts=True)
    out = np.zeros(len(words) * COUNTERS, np.uint8)
    out[cells] = np.minimum(counts, 255)
    return out.reshape(-1, COUNTERS)


class Split(NamedTuple):
    """A node of a k-d tree: words with up to ``most`` of one letter are below, the others above."""

    letter: int
    most: int
    below: Split | np.ndarray
    above: Split | np.ndarray


def build_tree(counts: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Split | np.ndarray:
    """Split words at the median of the letter whose counts vary most, down to ``leaf`` words or equal ones."""
    rows = np.arange(len(counts)) if rows is None else rows
    if len(rows) > leaf:
        own = counts[rows]
        letter = int(own.astype(np.float32).var(0).argmax())
        column = own[:, letter]
        if column.min() < column.max():
            most = min(int(np.median(column)), int(column.max()) - 1)
            under = column <= most
            return Split(letter, most, build_tree(counts, leaf, rows[under]), build_tree(counts, leaf, rows[~under]))
    return rows


def search_boxes(
    tree: Split | np.ndarray, counts: np.ndarray, down: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The leaves of a tree with the rows of ``counts`` that reach each one.

    A row reaches a box if one letter more, and ``down`` letters fewer, take its counts into it.
    """

    def visit(node, rows, more, fewer, bounds):
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            yield node, rows
            return
        own = counts[rows, node.letter].astype(np.int64)
        low, high = bounds.get(node.letter, (0, 1 << 30))
        # The part of the way that this letter needs already is replaced by what the smaller box needs.
        into = fewer + np.maximum(own - node.most, 0) - np.maximum(own - high, 0)
        near = into <= down
        yield from visit(node.below, rows[near], more[near], into[near], {**bounds, node.letter: (low, node.most)})
        into = more + np.maximum(node.most + 1 - own, 0) - np.maximum(low - own, 0)
        near = into <= 1
        yield from visit(node.above, rows[near], into[near], fewer[near], {**bounds, node.letter: (node.most + 1, high)})

    zero = np.zeros(len(counts), np.int64)
    yield from visit(tree, np.arange(len(counts)), zero, zero, {})


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether one replaced or inserted letter leads from each row of letters to the row beside it."""
    size = shorter.shape[1]
    if longer.shape[1] == size:
        return (shorter != longer).sum(1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :size], axis=1).sum(1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_start + same_end >= size


def _letters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def pairs_within(tree, known: list[str], known_counts: np.ndarray, asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``asked`` and ``known`` words that are one edit apart.

    All words asked for have one length; the known ones have that or one letter more.
    """
    replaced = len(asked[0]) == len(known[0])
    counts, asked_letters, known_letters = letter_counts(asked), _letters(asked), _letters(known)
    # Letters that no known word has only add to the length of the counts.
    used = np.flatnonzero(known_counts.any(0))
    near, own = known_counts[:, used].astype(np.float32), counts[:, used].astype(np.float32)
    # With these two columns, a product is the squared distance with its sign turned.
    near = np.column_stack([2 * near, -(near**2).sum(1), np.full(len(near), -1, np.float32)])
    own = np.column_stack([own, np.ones(len(own), np.float32), (counts.astype(np.float32) ** 2).sum(1)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for leaf, rows in search_boxes(tree, counts, int(replaced)):
        for at in range(0, len(rows), 4096):
            some = rows[at : at + 4096]
            # Counts that differ by one up and one down at most have a squared distance of two at most.
            a, b = np.divmod(np.flatnonzero(own[some] @ near[leaf].T >= -2), len(leaf))
            a, b = some[a], leaf[b]
            step = max(1, LETTERS // len(known[0]))
            for k in range(0, len(a), step):
                edit = one_edit(asked_letters[a[k : k + step]], known_letters[b[k : k + step]])
                found.append((a[k : k + step][edit], b[k : k + step][edit]))
    return tuple(map(np.concatenate, zip(*found)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that one inserted, deleted or replaced letter connects, in both directions.

    ``words`` has ``word``, distinct, and ``n``; it should be a written table, as it is read several times.
    Returns ``word``, ``near`` and ``near_n``, the near word's n.  Leaves of the vocabulary that hold more words
    than a block, such as many words with the same letters, are cut into blocks, and the words asked for go to each.
    """
    total = words.count()
    sample = words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).toPandas()["word"]
    trees = {}
    for size, own in sample.groupby(sample.str.len()):
        tree = build_tree(letter_counts(own.tolist()), max(1, LEAF * len(sample) // total))
        trees[int(size)] = _numbered(tree, iter(range(len(sample))))
    # A length that isn't in the sample has a single leaf.
    only = np.zeros(1, np.int64)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send each word to its own leaf, and as a question to all leaves that its near words can be in."""
        for frame in frames:
            for size, own in frame.groupby(frame["word"].str.len()):
                counts, placed = letter_counts(own["word"].tolist()), []
                for length in (size, size + 1):
                    for leaf, rows in search_boxes(trees.get(length, only), counts, int(length == size)):
                        placed.append(own.iloc[rows].assign(size=length, leaf=leaf[0], asked=True))
                for leaf, rows in _own_leaves(trees.get(size, only), counts):
                    placed.append(own.iloc[rows].assign(size=size, leaf=leaf[0], asked=False))
                yield pd.concat(placed)

    placed = checkpoint(words.select("word", "n").mapInPandas(place, "word string, n long, size int, leaf long, asked boolean"))
    full = placed.where("not asked").groupBy("size", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own_block = F.array(F.pmod(F.xxhash64("word"), F.col("blocks")))
    blocks = F.when(F.col("asked"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own_block)
    dealt = placed.join(full, ["size", "leaf"]).withColumn("block", F.explode(blocks)).drop("blocks")
    key = ["size", "leaf", "block"]

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each block's own words come first and are kept; those asked for stream past them."""
        now, parts, tree = None, [], None
        for frame in frames:
            for block, rows in frame.groupby(key, sort=False):
                if block != now:
                    now, parts, tree = block, [], None
                parts.append(rows[~rows["asked"]])
                asked = rows[rows["asked"]]
                if asked.empty:
                    continue
                if tree is None:
                    known = pd.concat(parts)
                    names, counts = known["word"].tolist(), letter_counts(known["word"].tolist())
                    tree = build_tree(counts, INNER)
                for _, own in asked.groupby(asked["word"].str.len()):
                    a, b = pairs_within(tree, names, counts, own["word"].tolist())
                    one, other = own.iloc[a], known.iloc[b]
                    yield _pairs(one, other)
                    if len(own["word"].iloc[0]) < block[0]:
                        yield _pairs(other, one)

    return dealt.repartition(*key).sortWithinPartitions(*key, "asked").mapInPandas(match, "word string, near string, near_n long")


def _pairs(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"word": one["word"].to_numpy(), "near": other["word"].to_numpy(), "near_n": other["n"].to_numpy()})


def _numbered(tree, numbers: Iterator[int]):
    """The tree with one number in place of each leaf's rows."""
    if isinstance(tree, np.ndarray):
        return np.array([next(numbers)])
    return tree._replace(below=_numbered(tree.below, numbers), above=_numbered(tree.above, numbers))


def _own_leaves(tree, counts: np.ndarray, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The leaves of a tree with the rows whose counts lie in each one."""
    rows = np.arange(len(counts)) if rows is None else rows
    if isinstance(tree, np.ndarray):
        yield tree, rows
        return
    under = counts[rows, tree.letter] <= tree.most
    yield from _own_leaves(tree.below, counts, rows[under])
    yield from _own_leaves(tree.above, counts, rows[~under])


def variant_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Group spelling variants under the forms that are used most.

    ``words`` has ``word``, distinct and not null, and its count ``n``.  A word's form is its near word (one
    edit away) of the largest n, the first in code-point order among equals, if that is at least ``ratio``
    times the word's own.  Returns ``word``, ``form`` (or null), ``root`` (the last form on the way from word to
    form; the word itself if it has none), ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    words = checkpoint(words.select("word", "n"))
    if words.isEmpty():
        return words.selectExpr("word", "word as form", "word as root", "n", "n as n_near", "n as form_n")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    known = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    follows = F.col("form_n") >= ratio * F.col("n")
    columns = {
        "form": F.when(follows, F.col("best.near")),
        "n_near": F.coalesce("n_near", F.lit(0)).cast("long"),
        "form_n": F.when(follows, F.col("form_n")),
    }
    forms = checkpoint(known.withColumns(columns).select("word", "form", "n", "n_near", "form_n"))
    # Each round doubles the steps that a root is ahead; n grows with each step, so there are few.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = checkpoint(roots.join(ahead, "root", "left"))
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            break
    out = forms.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
