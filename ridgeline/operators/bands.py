"""Candidate peaks and troughs of high/low band series, such as ask/bid quotes.

A band peak is read from ``low`` and a band trough from ``hi``, so a swing only
counts when it clears the spread.  Every function takes a DataFrame of one or
many ordered series described by a ``SeriesLayout``.  Candidate tables carry an
``extrema`` column ("maxima" or "minima"); one x can carry both labels, so
candidate tables are ordered by ``(x, extrema)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.columns import MAXIMA, MINIMA, band_value, slope as slope_expr
from ridgeline.operators.ordered import (
    ChangeCount, FillBackward, Next, Prev, SeriesLayout, scan,
)
from ridgeline.plans.lineage import checkpoint

LABEL = "extrema"


def band_slope(series: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi", low: str = "low",
               diff_hi: str = "diff_hi", diff_low: str = "diff_low") -> DataFrame:
    """Backward slopes of ``hi`` and ``low``; the first row of each series is dropped."""
    s = scan(series, layout, x, [Prev("_px", x, 1), Prev("_ph", hi, 1), Prev("_pl", low, 1)])
    s = s.where(F.col("_px").isNotNull())
    dx = F.col(x) - F.col("_px")
    s = s.withColumn(diff_hi, slope_expr(F.col(hi) - F.col("_ph"), dx))
    s = s.withColumn(diff_low, slope_expr(F.col(low) - F.col("_pl"), dx))
    return s.drop("_px", "_ph", "_pl")


def _explode_labels(df: DataFrame, is_peak, is_trough) -> DataFrame:
    labels = F.array_compact(F.array(F.when(is_peak, F.lit(MAXIMA)), F.when(is_trough, F.lit(MINIMA))))
    return df.withColumn(LABEL, F.explode(labels))


def band_turning_points(slopes: DataFrame, layout: SeriesLayout, x: str = "x",
                        diff_hi: str = "diff_hi", diff_low: str = "diff_low") -> DataFrame:
    """Raw band turns without skipping flats: peaks of ``low``, troughs of ``hi``."""
    s = scan(slopes, layout, x, [Next("_nh", diff_hi, 1), Next("_nl", diff_low, 1)])
    peak = (F.col(diff_low) > 0) & (F.col("_nl") < 0)
    trough = (F.col(diff_hi) < 0) & (F.col("_nh") > 0)
    s = s.withColumn("_pk", F.coalesce(peak, F.lit(False))).withColumn("_tr", F.coalesce(trough, F.lit(False)))
    return _explode_labels(s.drop("_nh", "_nl"), F.col("_pk"), F.col("_tr")).drop("_pk", "_tr")


def _candidate_flags(slopes: DataFrame, layout: SeriesLayout, x: str, diff_hi: str, diff_low: str) -> DataFrame:
    """Flag first-order candidates, skipping flats by looking at the next nonzero slope."""
    s = scan(slopes, layout, x, [
        FillBackward("_nh", F.when(F.col(diff_hi) != 0, F.col(diff_hi)), inclusive=False),
        FillBackward("_nl", F.when(F.col(diff_low) != 0, F.col(diff_low)), inclusive=False),
    ])
    s = s.withColumn("_tr", F.coalesce((F.col(diff_hi) < 0) & (F.col("_nh") > 0), F.lit(False)))
    s = s.withColumn("_pk", F.coalesce((F.col(diff_low) > 0) & (F.col("_nl") < 0), F.lit(False)))
    return s.drop("_nh", "_nl")


def trough_candidates(slopes: DataFrame, layout: SeriesLayout, x: str = "x", diff_hi: str = "diff_hi",
                      diff_low: str = "diff_low") -> DataFrame:
    """Turns of ``hi`` from falling to rising, skipping flats, labelled "minima"."""
    s = _candidate_flags(slopes, layout, x, diff_hi, diff_low)
    return s.where("_tr").withColumn(LABEL, F.lit(MINIMA)).drop("_tr", "_pk")


def peak_candidates(slopes: DataFrame, layout: SeriesLayout, x: str = "x", diff_hi: str = "diff_hi",
                    diff_low: str = "diff_low") -> DataFrame:
    """Turns of ``low`` from rising to falling, skipping flats, labelled "maxima"."""
    s = _candidate_flags(slopes, layout, x, diff_hi, diff_low)
    return s.where("_pk").withColumn(LABEL, F.lit(MAXIMA)).drop("_tr", "_pk")


def first_order_candidates(slopes: DataFrame, layout: SeriesLayout, x: str = "x", diff_hi: str = "diff_hi",
                           diff_low: str = "diff_low") -> DataFrame:
    """Trough candidates of ``hi`` and peak candidates of ``low`` together.

    A row strictly inside both neighbours is both, giving two rows at one x.
    The slope columns are dropped.
    """
    s = _candidate_flags(slopes, layout, x, diff_hi, diff_low).where(F.col("_pk") | F.col("_tr"))
    return _explode_labels(s, F.col("_pk"), F.col("_tr")).drop("_pk", "_tr", diff_hi, diff_low)


def second_order_candidates(candidates: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi",
                            low: str = "low") -> DataFrame:
    """Peaks among the peak candidates and troughs among the trough candidates.

    Each label's candidates form their own series; its slopes are taken and
    the first-order rule for that label is applied to them.
    """
    per_label = layout.extend(LABEL)
    slopes = band_slope(candidates, per_label, x, hi, low, "_dh", "_dl")
    flagged = _candidate_flags(slopes, per_label, x, "_dh", "_dl")
    keep = ((F.col(LABEL) == MINIMA) & F.col("_tr")) | ((F.col(LABEL) == MAXIMA) & F.col("_pk"))
    return flagged.where(keep).drop("_tr", "_pk", "_dh", "_dl")


def collapse_runs(candidates: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi",
                  low: str = "low") -> DataFrame:
    """Keep the best row of each run of equal labels; the earliest wins a tie.

    Rows are ordered by ``(x, extrema)``.  The run number counts label changes
    up to and including all rows at the row's x, so two labels at one x share
    a run.  Within a run, peaks whose ``low`` equals the run's largest value
    and troughs whose ``hi`` equals its smallest (a row's value being ``low``
    for a peak and ``hi`` for a trough) survive, and the first survivor is
    kept.  A mixed run can keep nothing.

    Runs are reduced with a grouped aggregation (partial aggregation first),
    so a very long run never has to sit in one task.
    """
    runs = _run_summaries(candidates, layout, x, hi, low)
    return _survivors(runs, candidates.columns, layout, x)


def _run_summaries(candidates: DataFrame, layout: SeriesLayout, x: str, hi: str, low: str) -> DataFrame:
    by = list(layout.by)
    s = scan(candidates, layout, [x, LABEL], [ChangeCount("_run", LABEL, "range")])
    if layout.bucket is None:
        return _reduce_runs(s, [*by, "_run"], candidates.columns, x, hi, low)
    # Only a bucket's first and last run can go on in another bucket; all others are reduced where they are.
    ends = s.groupBy(*layout.keys).agg(F.array_distinct(F.array(F.min("_run"), F.max("_run"))).alias("_runs"))
    across = ends.select(*by, F.explode("_runs").alias("_run")).groupBy(*by, "_run").count().where("count > 1")
    across = F.broadcast(checkpoint(across.drop("count")))
    key = [*by, "_run"]
    within = _reduce_runs(s.join(across, key, "left_anti"), [*layout.keys, "_run"], candidates.columns, x, hi, low)
    joined = _reduce_runs(s.join(across, key, "left_semi"), key, candidates.columns, x, hi, low)
    return within.drop(layout.bucket).unionByName(joined)


def _reduce_runs(s: DataFrame, key: list[str], columns: list[str], x: str, hi: str, low: str) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in columns])
    is_max, is_min = F.col(LABEL) == MAXIMA, F.col(LABEL) == MINIMA
    v = band_value(LABEL, hi, low)
    return s.groupBy(*key).agg(
        F.max(F.when(is_max, F.struct(F.col(low).alias("v"), (-F.col(x)).alias("o"), payload.alias("row")))).alias("_bm"),
        F.min(F.when(is_min, F.struct(F.col(hi).alias("v"), F.col(x).alias("o"), payload.alias("row")))).alias("_bn"),
        F.max(v).alias("_vmax"),
        F.min(v).alias("_vmin"),
        F.count(F.lit(1)).alias("_size"),
    )


def _survivor_column(x: str):
    m = F.when(F.col("_bm.v") == F.col("_vmax"), F.col("_bm.row"))
    n = F.when(F.col("_bn.v") == F.col("_vmin"), F.col("_bn.row"))
    return (F.when(m.isNull(), n).when(n.isNull(), m)
            .when(m.getField(x) <= n.getField(x), m).otherwise(n))


def _survivors(runs: DataFrame, columns: list[str], layout: SeriesLayout, x: str = "x") -> DataFrame:
    kept = runs.select(*layout.by, _survivor_column(x).alias("_keep")).where(F.col("_keep").isNotNull())
    # The key comes from the run, not from the row it keeps, so series stay in their partition without a shuffle.
    return kept.select(*[c if c in layout.by else f"_keep.{c}" for c in columns])


def _outermost(candidates: DataFrame, layout: SeriesLayout, x: str, hi: str, low: str, pick) -> DataFrame:
    """The outermost candidate of each series in order of ``(x, extrema)``, and its neighbour's values in ``_next``.

    ``pick`` is ``F.min`` for the first candidate and ``F.max`` for the last.  Both rows come from grouped
    aggregations with partial results, so a long series is neither sorted nor gathered in one task.
    Series with fewer than two candidates give nothing.
    """
    by = list(layout.by)
    rows = candidates.select(
        F.struct(F.lit(0), *by).alias("_series"),
        F.struct(F.col(x).alias("x"), F.col(LABEL).alias("label"), F.col(hi).alias("hi"), F.col(low).alias("low")).alias("_at"),
        F.struct(*candidates.columns).alias("_row"),
    )
    ends = rows.groupBy("_series").agg(pick("_at").alias("_end")).withColumnRenamed("_series", "_of")
    is_end = F.col("_at") == F.col("_end")
    pairs = rows.join(ends, F.col("_series").eqNullSafe(F.col("_of"))).groupBy("_series").agg(
        F.first(F.when(is_end, F.col("_row")), ignorenulls=True).alias("_row"),
        # A repeated row is its own neighbour.
        F.when(F.count_if(is_end) > 1, F.first("_end")).otherwise(pick(F.when(~is_end, F.col("_at")))).alias("_next"),
    )
    return pairs.where(F.col("_next").isNotNull()).select("_row.*", "_next")


def first_extremum(candidates: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi",
                   low: str = "low") -> DataFrame:
    """The first candidate of each series, unlabelled if the second has the same label and is better.

    Series with fewer than two candidates give nothing.
    """
    s = _outermost(candidates, layout, x, hi, low, F.min)
    ok = (F.when(F.col(LABEL) == MAXIMA, F.col(low) >= F.col("_next.low"))
          .when(F.col(LABEL) == MINIMA, F.col(hi) <= F.col("_next.hi")))
    return s.withColumn(LABEL, F.when((F.col("_next.label") != F.col(LABEL)) | ok, F.col(LABEL))).drop("_next")


def last_extremum(candidates: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi",
                  low: str = "low") -> DataFrame:
    """The last candidate of each series, unlabelled if the one before has the same label and is at least as good.

    Series with fewer than two candidates give nothing.
    """
    s = _outermost(candidates, layout, x, hi, low, F.max)
    ok = (F.when(F.col(LABEL) == MAXIMA, F.col(low) > F.col("_next.low"))
          .when(F.col(LABEL) == MINIMA, F.col(hi) < F.col("_next.hi")))
    return s.withColumn(LABEL, F.when((F.col("_next.label") != F.col(LABEL)) | ok, F.col(LABEL))).drop("_next")


def rolling_candidates(candidates: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi",
                       low: str = "low", distinct: bool = True) -> DataFrame:
    """Resolve two-label rows both ways, collapse and prune each version once, unite them.

    Version "U" keeps only the peak at an x with both labels and version "L"
    only the trough.  Each version is collapsed and pruned once with distance
    0; the distinct union of both is returned (``distinct=False`` leaves
    copies for a caller that removes them anyway).  Versions are made with
    ``explode``, so rows keep their series partitioning.
    """
    from ridgeline.operators.pruning import prune_once

    s = scan(candidates, layout, [x, LABEL], [Prev("_px", x, 1), Next("_nx", x, 1)])
    shared_x = F.coalesce((F.col("_px") == F.col(x)) | (F.col("_nx") == F.col(x)), F.lit(False))
    only = F.when(F.col(LABEL) == MAXIMA, F.lit("U")).otherwise(F.lit("L"))
    versions = F.when(shared_x, F.array(only)).otherwise(F.array(F.lit("U"), F.lit("L")))
    s = s.withColumn("_version", F.explode(versions)).drop("_px", "_nx")
    per_version = layout.extend("_version")
    collapsed = collapse_runs(s, per_version, x, hi, low)
    pruned = prune_once(collapsed, per_version, x, hi, low, 0.0).drop("_version")
    return pruned.dropDuplicates([*layout.by, x, LABEL]) if distinct else pruned


def band_candidates(slopes: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi", low: str = "low",
                    diff_hi: str = "diff_hi", diff_low: str = "diff_low") -> DataFrame:
    """Distinct union of second-order and rolling candidates, from band slopes."""
    first = first_order_candidates(slopes, layout, x, diff_hi, diff_low)
    second = second_order_candidates(first, layout, x, hi, low)
    rolling = rolling_candidates(first, layout, x, hi, low, distinct=False)
    both = second.unionByName(rolling)
    if layout.keys:
        # One exchange on the series key serves the dedupe and the windows after it.
        both = both.repartition(*layout.keys)
    return both.dropDuplicates([*layout.keys, x, LABEL])


def attach_extrema(series: DataFrame, extrema: DataFrame, by: list[str] | tuple[str, ...], x: str = "x") -> DataFrame:
    """Left-join final labels to a series on the series key and x, ordered by them."""
    labels = extrema.select(*by, x, LABEL)
    return series.join(labels, [*by, x], "left").orderBy(*by, x)
