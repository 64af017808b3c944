"""The whole band pipeline: slopes, candidates, collapsing and pruning to the stop rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ridgeline.functions.columns import axis_number, is_number
from ridgeline.operators.bands import LABEL, band_candidates, band_slope, collapse_runs
from ridgeline.operators.ordered import SeriesLayout, union_parts
from ridgeline.operators.pruning import PruneResult, prune_extrema


def starting_candidates(series: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi",
                        low: str = "low") -> DataFrame:
    """Collapsed band candidates, where pruning starts."""
    slopes = band_slope(series, layout, x, hi, low)
    return collapse_runs(band_candidates(slopes, layout, x, hi, low), layout, x, hi, low)


def band_extrema(series: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi", low: str = "low",
                 min_distance: float | str | Column = 0.0, converge: bool = False,
                 max_rounds: int | None = None, final_below: int = 0) -> PruneResult:
    """Final band turns of every series and the pruning rounds that produced them.

    ``min_distance`` is the minimum swing for pruning (a number, or a column of
    ``series`` holding each series' own distance); candidate finding always
    uses 0.  See ``prune_extrema`` for the stop rules.
    """
    start = starting_candidates(series, layout, x, hi, low)
    return prune_extrema(start, layout, x, hi, low, min_distance, converge, max_rounds, final_below)


def annotate_band(series: DataFrame, layout: SeriesLayout, x: str = "x", hi: str = "hi", low: str = "low",
                  min_distance: float | str | Column = 0.0, converge: bool = False) -> DataFrame:
    """Every series row with a nullable ``extrema`` label of its confirmed turn.

    Rows whose axis or band is null or NaN stay unlabelled and don't affect their neighbours.
    x may be a number, a date or a timestamp.  The column name ``_axis`` is reserved.
    """
    usable = series.withColumn("_axis", axis_number(series, x)).where(is_number("_axis") & is_number(hi) & is_number(low))
    final = band_extrema(usable, layout, "_axis", hi, low, min_distance, converge).extrema
    return series.join(final.select(*layout.by, x, LABEL), [*layout.by, x], "left")


def band_extrema_parts(parts: list[tuple[DataFrame, SeriesLayout]], min_distance: float | str | Column = 0.0,
                       converge: bool = False, x: str = "x", hi: str = "hi", low: str = "low",
                       final_below: int = 0) -> PruneResult:
    """``band_extrema`` of every size-routed part (see ``split_by_size``), united."""
    results = [band_extrema(df, layout, x, hi, low, min_distance=min_distance, converge=converge,
                            final_below=final_below)
               for df, layout in parts]
    return PruneResult(union_parts([r.extrema for r in results]), union_parts([r.rounds for r in results]))
