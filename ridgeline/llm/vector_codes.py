"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in a few rounds over all vectors.  Nearest entries come from a
geometric near-neighbour access tree over a codebook: a node holds split points, gives
every other entry to the closest of them, and keeps for each pair of them the range of
distances from the one to the entries of the other.  A distance from a vector to a split
point then rules out whole groups of entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ridgeline.llm.vector_search import whole_components
from ridgeline.plans.lineage import checkpoint

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Split points of a node.
SPLITS = 16
#: Components beyond this could overflow the exact distances.
LARGEST = 2**24
#: Rounding of distances that are computed in floating point, as a part of the largest one; far more than occurs.
ROUNDING = 1e-9


class Node(NamedTuple):
    """Split points (numbers of entries), and for split points i and j the distances from i to the group of j."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    groups: list[Node | None]


def build_tree(entries: np.ndarray, numbers: np.ndarray | None = None) -> Node:
    """A tree over codebook entries.  Split points are chosen far from each other."""
    numbers = np.arange(len(entries)) if numbers is None else numbers
    own = entries[numbers].astype(np.float64)
    chosen = [0]
    far = ((own - own[0]) ** 2).sum(1)
    while len(chosen) < min(SPLITS, len(numbers)):
        # Chosen points are never chosen again, even where all others equal one of them.
        far[chosen] = -1
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((own - own[chosen[-1]]) ** 2).sum(1))
    rest = np.setdiff1d(np.arange(len(numbers)), chosen)
    distances = np.sqrt(((own[rest][:, None] - own[chosen]) ** 2).sum(2))
    closest = distances.argmin(1) if len(rest) else np.zeros(0, np.int64)
    shape = (len(chosen), len(chosen))
    nearest, farthest, groups = np.full(shape, np.inf), np.full(shape, -np.inf), []
    for j in range(len(chosen)):
        group = closest == j
        groups.append(build_tree(entries, numbers[rest[group]]) if group.any() else None)
        if group.any():
            nearest[:, j], farthest[:, j] = distances[group].min(0), distances[group].max(0)
    return Node(numbers[chosen], nearest, farthest, groups)


def nearest_entries(tree: Node, entries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each vector, the first of equally near ones, and its squared distance, exactly.

    Floating-point distances only rule entries out, with room for rounding; whole numbers decide among the rest.
    """
    points, queries = entries.astype(np.float64), vectors.astype(np.float64)
    sizes, lengths = (points**2).sum(1), (queries**2).sum(1)
    slack = ROUNDING * (1 + lengths + sizes.max())
    least = np.full(len(vectors), np.inf)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(entries))

    def visit(node: Node, rows: np.ndarray) -> None:
        squares = lengths[rows, None] + sizes[node.splits] - 2 * queries[rows] @ points[node.splits].T
        least[rows] = np.minimum(least[rows], squares.min(1))
        at, split = np.nonzero(squares <= (least + slack)[rows, None])
        row, entry = rows[at], node.splits[split]
        exact = ((vectors[row] - entries[entry]) ** 2).sum(1)
        order = np.lexsort((entry, exact, row))
        row, entry, exact = row[order], entry[order], exact[order]
        first = np.append(True, row[1:] != row[:-1])[: len(row)]
        row, entry, exact = row[first], entry[first], exact[first]
        better = (exact < best[row]) | ((exact == best[row]) & (entry < number[row]))
        best[row[better]], number[row[better]] = exact[better], entry[better]
        # Both ends of what rounding can do to a distance.
        low = np.sqrt(np.maximum(squares - slack[rows, None], 0))
        high = np.sqrt(np.maximum(squares + slack[rows, None], 0))
        for j, group in enumerate(node.groups):
            if group is not None:
                reach = np.sqrt(least[rows] + slack[rows])[:, None] * (1 + ROUNDING)
                near = (low - reach <= node.farthest[:, j] * (1 + ROUNDING)) & (high + reach >= node.nearest[:, j] * (1 - ROUNDING))
                left = rows[near.all(1)]
                if len(left):
                    visit(group, left)

    if len(vectors):
        visit(tree, np.arange(len(vectors)))
    return number, best


def _stack(frame: pd.DataFrame, length: int) -> np.ndarray:
    vectors = [np.asarray(v) for v in frame["vector"]]
    if any(len(v) != length for v in vectors):
        raise ValueError(f"all vectors must have {length} components, as the first ones have")
    stacked = np.stack(vectors).astype(np.int64)
    if np.abs(stacked).max(initial=0) > LARGEST:
        raise ValueError(f"components must lie within {LARGEST}")
    return stacked


def learn_codebooks(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "vector",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> np.ndarray:
    """Codebooks of whole numbers, as an array of part, entry and component.

    ``vectors`` holds vectors of whole numbers, all of one length that ``parts`` divides; null ones take no part.
    Each codebook starts as that part of the vectors with the smallest ids (equal ids: the smallest vectors).
    Each round moves an entry to the mean, rounded down, of the parts that are nearest to it.  Fewer vectors
    than ``entries`` give smaller codebooks.  Without vectors, the array is empty.
    """
    kept = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).where("vector is not null")
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toPandas()
    if first.empty:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(first["vector"].iloc[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = _stack(first, length).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = length // parts
    sums = [F.sum(F.col("total")[k]).alias(f"s{k}") for k in range(width)]
    for _ in range(rounds):
        trees = [build_tree(book) for book in books]

        def add_up(frames: Iterator[pd.DataFrame], books=books, trees=trees) -> Iterator[pd.DataFrame]:
            totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for frame in frames:
                if len(frame):
                    cut = _stack(frame, length).reshape(len(frame), parts, width)
                    for part, (tree, book) in enumerate(zip(trees, books)):
                        number, _ = nearest_entries(tree, book, cut[:, part])
                        np.add.at(totals[part], number, cut[:, part])
                        counts[part] += np.bincount(number, minlength=len(book))
            part, entry = np.nonzero(counts)
            total = pd.Series(list(totals[part, entry]), dtype=object)
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "total": total})

        moved = kept.select("vector").mapInPandas(add_up, "part int, entry int, n long, total array<long>")
        # One row for each entry in use.
        books = books.copy()
        for row in moved.groupBy("part", "entry").agg(F.sum("n").alias("n"), *sums).collect():
            books[row["part"], row["entry"]] = [row[f"s{k}"] // row["n"] for k in range(width)]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str = "vector") -> DataFrame:
    """Add ``code`` (the entry numbers of the parts, two hex digits each) and ``error`` (the squared distance to it).

    Rows whose vector is null are left out.  Input columns with these two names are replaced.
    """
    trees = [build_tree(book) for book in books] if books.size else []
    kept = vectors.where(F.col(vector).isNotNull()).drop("code", "error")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                cut = _stack(frame[[vector]].set_axis(["vector"], axis=1), books.shape[0] * books.shape[2])
                cut = cut.reshape(len(frame), len(books), -1)
                found = [nearest_entries(tree, book, cut[:, k]) for k, (tree, book) in enumerate(zip(trees, books))]
                numbers = np.stack([number for number, _ in found], 1).astype(np.uint8)
                yield frame.assign(code=[n.tobytes().hex() for n in numbers], error=sum(error for _, error in found))

    added = StructType.fromDDL("code string, error long")
    return kept.mapInPandas(encode, StructType([*kept.schema.fields, *added.fields]))


def decode_vectors(codes: DataFrame, books: np.ndarray, code: str = "code") -> DataFrame:
    """Add ``decoded``: the vector of codebook entries that a code stands for; null for a null code."""

    @F.pandas_udf("array<long>")
    def decode(texts: pd.Series) -> pd.Series:
        parts = np.arange(len(books))
        return texts.map(lambda t: None if t is None else books[parts, list(bytes.fromhex(t))].ravel())

    return codes.withColumn("decoded", decode(code))


def components(vector: str | Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component x; null if the vector or a component is null or not finite."""
    return whole_components(vector, scale).cast("array<long>")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the errors of its label together."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", "label", components("embedding").alias("vector")
    )
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = checkpoint(encode_vectors(vectors, books).drop("vector"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
