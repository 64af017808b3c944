"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, and vectors of a
pivot are stored in rings of rising distance.  For a query q and a vector x at
distance r from pivot p, the score q.x is at most q.p + |q| r, so a ring needs a look
only if that bound reaches the k-th best score that the query has already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ridgeline.plans.lineage import checkpoint

PIVOTS = 32
#: Vectors from which the pivots are fitted, at most; every vector is indexed.
PIVOT_SAMPLE = 4096
RING = 2048
QUERIES = 1024


def whole_components(vector: str | Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(parts, lambda x: F.floor(x * scale).cast("double")))


def fit_pivots(vectors: np.ndarray, count: int, turns: int = 5) -> np.ndarray:
    """Pivots by k-means; the first ones are spread over the sample."""
    pivots = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)].copy()
    for _ in range(turns):
        nearest = _distances(vectors, pivots).argmin(1)
        for k in range(len(pivots)):
            if (nearest == k).any():
                pivots[k] = vectors[nearest == k].mean(0)
    return pivots


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """For each row of scores, the positions of its k highest, ties to smaller ids.  ``ids`` is sorted."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The k vectors with the highest inner product for each query, leaving out the query's own id.

    Both tables hold ids and vectors of doubles with whole-number components, of one length; scores are exact
    up to 2**53.  Rows with a null vector or id take no part.  Ties go to the smaller id.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; fewer than k rows if there are fewer vectors.
    A repeated id is found as often as it occurs, and a repeated query is answered once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("x")).dropna()
    asked = queries.select(F.col(vec_id).alias("query_id"), F.col(vector).alias("q")).dropna().dropDuplicates(["query_id"])
    total = rows.count()
    fields = "query_id long, rank int, vec_id long, score long"
    if not total:
        return spark.createDataFrame([], fields)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= 1_000_000 * PIVOT_SAMPLE / total)
    fitted = sample.select("x").limit(2 * PIVOT_SAMPLE).toPandas()["x"]
    fitted = fitted if len(fitted) else rows.select("x").limit(1).toPandas()["x"]
    pivots = fit_pivots(np.stack(fitted.to_numpy()), PIVOTS)

    def key(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                far = _distances(np.stack(frame["x"].to_numpy()), pivots)
                yield frame.assign(pivot=far.argmin(1).astype(np.int32), distance=far.min(1))

    keyed = rows.mapInPandas(key, "vec_id long, x array<double>, pivot int, distance double")

    def rings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pivot, own in frame.groupby("pivot"):
                for at in range(0, len(own), RING):
                    ring = own.iloc[at : at + RING].sort_values("vec_id", kind="stable")
                    data = np.stack(ring["x"].to_numpy()).tobytes()
                    reach = ring["distance"].max()
                    yield pd.DataFrame({"pivot": [pivot], "reach": [reach], "ids": [ring["vec_id"].to_numpy()], "data": [data]})

    # By id too, so that copies of one vector, which share a distance, spread over many tasks.
    index = checkpoint(
        keyed.repartitionByRange("pivot", "distance", "vec_id")
        .sortWithinPartitions("pivot", "distance")
        .mapInPandas(rings, "pivot int, reach double, ids array<long>, data binary")
    )

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ring in frame.itertuples():
                ids, known = np.asarray(ring.ids), np.asarray(ring.floors)
                asked_ids, q = np.asarray(ring.queries), np.stack(ring.q)
                scores = q @ np.frombuffer(ring.data).reshape(len(ids), -1).T
                scores[asked_ids[:, None] == ids] = -np.inf
                best = _best(scores, ids, k)
                found = np.take_along_axis(scores, best, 1)
                keep = (found >= known[:, None]) & (found > -np.inf)
                yield pd.DataFrame(
                    {"query_id": np.repeat(asked_ids, keep.sum(1)), "vec_id": ids[best][keep], "score": found[keep].astype(np.int64)}
                )

    def visit(wanted: DataFrame, condition: Column) -> DataFrame:
        """Score queries (with ``pivot``, ``least`` distance and ``floor`` score) in blocks against rings."""
        block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
        one = F.struct("query_id", "q", "floor")
        dealt = wanted.groupBy("pivot", block.alias("block")).agg(F.min("least").alias("least"), F.collect_list(one).alias("all"))
        met = index.join(dealt, "pivot").where(condition).select(
            "ids", "data", F.col("all.query_id").alias("queries"), F.col("all.q").alias("q"), F.col("all.floor").alias("floors")
        )
        return met.mapInPandas(score, "query_id long, vec_id long, score long")

    blocks = max(1, -(-asked.count() // QUERIES))
    home = asked.withColumnRenamed("q", "x").withColumnRenamed("query_id", "vec_id").mapInPandas(
        key, "vec_id long, x array<double>, pivot int, distance double"
    )
    home = home.select(
        F.col("vec_id").alias("query_id"), F.col("x").alias("q"), "pivot", "distance", F.lit(float("-inf")).alias("floor")
    )
    # First the rings around the query itself: those from its own distance on, and the one before.
    near = visit(home.withColumn("least", F.col("distance")), F.col("reach") >= F.col("least"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = near.withColumn("n", F.row_number().over(order)).where(F.col("n") == k).select("query_id", F.col("score").cast("double").alias("floor"))

    reaches = {row["pivot"]: row["reach"] for row in index.groupBy("pivot").agg(F.max("reach").alias("reach")).collect()}

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each pivot, the distance from which its vectors can reach the query's floor."""
        for frame in frames:
            if len(frame):
                q = np.stack(frame["q"].to_numpy())
                length = np.maximum(np.sqrt((q**2).sum(1)), 1e-300)
                for pivot, reach in reaches.items():
                    # A little less, so that rounding never hides a vector.
                    least = (frame["floor"].to_numpy() - q @ pivots[pivot]) / length - 1e-6 * (1 + reach)
                    hit = frame[["query_id", "q", "floor"]].assign(pivot=np.int32(pivot), least=least)
                    yield hit[least <= reach]

    wanted = asked.join(floors, "query_id", "left").select(
        "query_id", "q", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")
    )
    wanted = wanted.mapInPandas(expand, "query_id long, q array<double>, floor double, pivot int, least double")
    found = visit(wanted, F.col("reach") >= F.col("least"))
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        "vec_id", whole_components("embedding").alias("vector")
    )
    return search(vectors, vectors.where("vec_id % 20 = 0"))
