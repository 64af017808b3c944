"""Pruning of collapsed band candidates: neighbour tests, one round, and the loop.

A peak survives when its ``low`` clears the surrounding troughs' ``hi`` (and a
trough mirrors that), so only swings that beat the spread plus a minimum
distance ``d`` remain.  ``d`` is a price distance; it may be a number or the
name of a column holding each series' own distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.columns import MAXIMA, MINIMA
from ridgeline.operators.bands import LABEL, _run_summaries, _survivor_column
from ridgeline.operators.ordered import Next, Prev, RunningSum, SeriesLayout, scan
from ridgeline.plans.lineage import checkpoint, checkpoint_by_key

# Candidates that a task prunes, at least; with more data than this for each shuffle partition, tasks grow.
ROWS_PER_TASK = 50_000


def _distance(d: float | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        return F.col(d)
    return F.lit(float(d))


def _with_tests(cands: DataFrame, layout: SeriesLayout, x: str, hi: str, low: str, d) -> DataFrame:
    """Add ``_fwd`` and ``_bwd``: whether each row passes the forward and backward test."""
    s = scan(cands, layout, [x, LABEL], [
        Next("_h1", hi, 1), Next("_l1", low, 1), Next("_h2", hi, 2), Next("_l2", low, 2),
        Prev("_hp1", hi, 1), Prev("_lp1", low, 1), Prev("_hp2", hi, 2), Prev("_lp2", low, 2),
    ])
    dist = _distance(d)
    lo, h = F.col(low), F.col(hi)
    is_max, is_min = F.col(LABEL) == MAXIMA, F.col(LABEL) == MINIMA
    fwd = (F.when(is_max, ((lo > F.col("_h1") + dist) & (F.col("_h1") < F.col("_l2"))) | (lo >= F.col("_l2")))
           .when(is_min, ((h < F.col("_l1") - dist) & (F.col("_l1") > F.col("_h2"))) | (h <= F.col("_h2"))))
    bwd = (F.when(is_max, ((F.col("_lp2") > F.col("_hp1")) & (F.col("_hp1") + dist < lo)) | (lo > F.col("_lp2")))
           .when(is_min, ((F.col("_hp2") < F.col("_lp1")) & (F.col("_lp1") - dist > h)) | (h < F.col("_hp2"))))
    # Rows without two neighbours on a side give null here and fail that test.
    s = s.withColumn("_fwd", F.coalesce(fwd & F.col("_l2").isNotNull() & F.col("_h2").isNotNull(), F.lit(False)))
    s = s.withColumn("_bwd", F.coalesce(bwd & F.col("_lp2").isNotNull() & F.col("_hp2").isNotNull(), F.lit(False)))
    return s.drop("_h1", "_l1", "_h2", "_l2", "_hp1", "_lp1", "_hp2", "_lp2")


def prune_forward(cands: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi", low: str = "low",
                  distance: float | str | Column = 0.0) -> DataFrame:
    """Rows 1..n-2 that still stand as turns against the next two rows; label in ``extrema_pass1``."""
    s = _with_tests(cands, layout, x, hi, low, distance).where("_fwd")
    return s.drop("_fwd", "_bwd").withColumnRenamed(LABEL, "extrema_pass1")


def prune_backward(cands: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi", low: str = "low",
                   distance: float | str | Column = 0.0) -> DataFrame:
    """Rows 3..n that still stand as turns against the previous two rows; label in ``extrema_pass2``."""
    s = _with_tests(cands, layout, x, hi, low, distance).where("_bwd")
    return s.drop("_fwd", "_bwd").withColumnRenamed(LABEL, "extrema_pass2")


def prune_once(cands: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi", low: str = "low",
               distance: float | str | Column = 0.0) -> DataFrame:
    """One pruning round, as a bag.

    Rows passing both tests, plus the first two rows passing the forward test
    and the last two passing the backward test, each occurrence kept: a row
    can appear up to three times, and an end row may have failed the other
    test.  Fewer than three rows give nothing.
    """
    s = _with_tests(cands, layout, x, hi, low, distance)
    s = scan(s, layout, [x, LABEL], [
        RunningSum("_fr", F.when(F.col("_fwd"), F.lit(1)), "rows"),
        RunningSum("_kr", F.when(F.col("_bwd"), F.lit(1)), "reverse"),
    ])
    both = (F.col("_fwd") & F.col("_bwd")).cast("int")
    head = (F.col("_fwd") & (F.col("_fr") <= 2)).cast("int")
    tail = (F.col("_bwd") & (F.col("_kr") <= 2)).cast("int")
    s = s.withColumn("_m", both + head + tail).where(F.col("_m") > 0)
    s = s.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_m"))))
    return s.drop("_fwd", "_bwd", "_fr", "_kr", "_m", "_copy")


@dataclass
class PruneResult:
    """Final candidates per series and the per-round counts that decided each stop."""

    extrema: DataFrame
    rounds: DataFrame


def prune_extrema(cands: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi", low: str = "low",
                  distance: float | str | Column = 0.0, converge: bool = False,
                  max_rounds: int | None = None, final_below: int = 0) -> PruneResult:
    """Repeat pruning rounds and collapsing until each series stops on its own counts.

    From a series' current set I, a round computes R = prune_once(I) and
    C = collapse_runs(R).  By default a series stops with C when I and R have
    the same row count (copies counted) or R and C do; this can stop before no
    more rows are removable.  With ``converge=True`` a series stops only when
    C has as many rows as I, and a series with fewer than four candidates is
    left unchanged; a C with fewer than ``final_below`` rows is final too.

    Each round is one distributed pass whose run table is checkpointed, so
    lineage stays short; only the question "does any series continue?" reaches
    the driver.  Every series stops by itself, as each further round loses a row;
    an explicit ``max_rounds`` raises instead of returning a partial result.
    ``rounds`` has one row per series and round: ``round``, ``n_in``,
    ``n_pruned``, ``n_collapsed`` and ``last``.
    """
    by = list(layout.by)
    columns = cands.columns
    done: list[DataFrame] = []
    reports: list[DataFrame] = []
    active = checkpoint(cands)
    if converge:
        sizes = active.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        active = _join_keys(active, sizes, by)
        done.append(active.where(F.col("_n") < 4).select(*columns))
        active = active.where(F.col("_n") >= 4).select(*columns)
    keep = checkpoint
    if by and not layout.bucket:
        # Whole series stay in their partition, so only the first round shuffles candidates.
        most = int(active.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = min(most, active.count() // ROWS_PER_TASK + 1)
        keep = partial(checkpoint_by_key, keys=by, buckets=buckets)
    round_no = 0
    while True:
        round_no += 1
        if max_rounds is not None and round_no > max_rounds:
            raise RuntimeError(f"pruning did not stop within {max_rounds} rounds")
        pruned = prune_once(active, layout, x, hi, low, distance)
        runs = keep(_run_summaries(pruned, layout, x, hi, low)
                    .select(*by, "_size", _survivor_column(x).alias("_keep")))
        n_in = active.groupBy(*by).agg(F.count(F.lit(1)).alias("n_in"))
        n_out = runs.groupBy(*by).agg(F.sum("_size").alias("n_pruned"), F.count("_keep").alias("n_collapsed"))
        counts = _join_keys(n_in, n_out, by, "left").fillna(0, ["n_pruned", "n_collapsed"])
        if converge:
            stop = (F.col("n_collapsed") == F.col("n_in")) | (F.col("n_collapsed") < final_below)
        else:
            stop = (F.col("n_in") == F.col("n_pruned")) | (F.col("n_pruned") == F.col("n_collapsed"))
        counts = checkpoint(counts.select(*by, F.lit(round_no).alias("round"),
                                          F.col("n_in").cast("long").alias("n_in"),
                                          F.col("n_pruned").cast("long").alias("n_pruned"),
                                          F.col("n_collapsed").cast("long").alias("n_collapsed"),
                                          stop.alias("last")))
        reports.append(counts)
        # The key comes from the run, not from the row it keeps, as the table is dealt by that column.
        collapsed = runs.where(F.col("_keep").isNotNull()).select(*[c if c in by else f"_keep.{c}" for c in columns])
        flagged = _join_keys(collapsed, counts.select(*by, "last"), by)
        done.append(flagged.where(F.col("last")).select(*columns))
        active = flagged.where(~F.col("last")).select(*columns)
        if counts.where(~F.col("last")).isEmpty():
            break
    return PruneResult(_union_all(done), _union_all(reports))


def _join_keys(left: DataFrame, right: DataFrame, by: list[str], how: str = "inner") -> DataFrame:
    """Join on the series key; a series without key columns has one summary row."""
    if by:
        return left.join(right, by, how)
    return left.crossJoin(right)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
