"""Peak and trough detection on plain ``(x, y)`` series.

Each function takes a DataFrame holding one or many ordered series, described
by a ``SeriesLayout`` (series key columns and an optional split bucket), and
returns a DataFrame.  Input rows must be detection rows: x unique within a
series and neither x nor y null or NaN (see ``ridgeline.sources.series``).
Extra columns are carried through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.columns import MAXIMA, MINIMA, axis_number, is_number, nonzero_sign, slope as slope_expr
from ridgeline.operators.ordered import FillBackward, FillForward, Next, Prev, RunningSum, SeriesLayout, scan


def slope(series: DataFrame, layout: SeriesLayout, x: str = "x", y: str = "y", out: str = "diff") -> DataFrame:
    """Backward difference quotient of y over x, attached to the later point.

    The first row of each series has no predecessor and is dropped.
    """
    s = scan(series, layout, x, [Prev("_px", x, 1), Prev("_py", y, 1)])
    s = s.where(F.col("_px").isNotNull())
    return s.withColumn(out, slope_expr(F.col(y) - F.col("_py"), F.col(x) - F.col("_px"))).drop("_px", "_py")


def drop_flats(slopes: DataFrame, diff: str = "diff") -> DataFrame:
    """Remove rows whose slope is zero or null; a plateau keeps the row that enters it."""
    return slopes.where(F.col(diff) != 0)


def _turn_label(d, nd):
    return F.when((d > 0) & (nd < 0), F.lit(MAXIMA)).when((d < 0) & (nd > 0), F.lit(MINIMA))


def turning_points(slopes: DataFrame, layout: SeriesLayout, x: str = "x", diff: str = "diff",
                   out: str = "extrema") -> DataFrame:
    """Label rows whose slope sign is opposite to the next row's, and keep only those.

    Zero slopes are not skipped here, so a turn through a flat gets no label.
    """
    s = scan(slopes, layout, x, [Next("_nd", diff, 1)])
    s = s.withColumn(out, _turn_label(F.col(diff), F.col("_nd"))).drop("_nd")
    return s.where(F.col(out).isNotNull())


def index_extrema(turns: DataFrame, layout: SeriesLayout, x: str = "x", out: str = "extrema_index") -> DataFrame:
    """Number the rows of each series from 0 in x order, one counter for both labels."""
    s = scan(turns, layout, x, [RunningSum("_pos", F.lit(1), "rows")])
    return s.withColumn(out, (F.col("_pos") - 1).cast("long")).drop("_pos")


def reduced_extrema(slopes: DataFrame, layout: SeriesLayout, x: str = "x", diff: str = "diff") -> DataFrame:
    """One indexed row per peak or trough, at the first point of its plateau.

    Flats are removed first, so a shelf (up, flat, up) is no turn and the
    series ends, and plateaus touching them, are never labelled.
    """
    turns = turning_points(drop_flats(slopes, diff), layout, x, diff)
    return index_extrema(turns, layout, x)


def plateau_starts(slopes: DataFrame, layout: SeriesLayout, x: str = "x", diff: str = "diff",
                   out: str = "start_of_flat_x") -> DataFrame:
    """Tag each slope row with the x at which its flat run began (null in a leading flat)."""
    start = F.when(F.col(diff) != 0, F.col(x))
    return scan(slopes, layout, x, [FillForward(out, start, inclusive=True)])


def spread_plateau_labels(tagged: DataFrame, layout: SeriesLayout, x: str = "x", diff: str = "diff",
                          start: str = "start_of_flat_x", label: str = "extrema",
                          index: str = "extrema_index") -> DataFrame:
    """Copy each plateau's first label and index to its flat rows; keep labelled rows.

    A run is the rows sharing ``start``; its first row is the one at
    ``x == start``.  Flat rows (``diff == 0``) take that row's label and index
    even when they are null; other rows keep their own; rows with a null
    ``start`` (a leading flat) get no label.
    """
    head = F.when(F.col(x) == F.col(start), F.struct(F.col(label).alias("l"), F.col(index).alias("i")))
    s = scan(tagged, layout, x, [FillForward("_head", head, inclusive=True)])
    flat = F.col(diff) == 0
    lab = F.when(F.col(start).isNull(), F.lit(None)).when(flat, F.col("_head.l")).otherwise(F.col(label))
    idx = F.when(F.col(start).isNull(), F.lit(None)).when(flat, F.col("_head.i")).otherwise(F.col(index))
    s = s.withColumn(label, lab).withColumn(index, idx.cast("long")).drop("_head")
    return s.where(F.col(label).isNotNull())


def complete_extrema(slopes: DataFrame, reduced: DataFrame, layout: SeriesLayout, key: list[str],
                     x: str = "x", diff: str = "diff") -> DataFrame:
    """Expand reduced turns to every point of their plateaus.

    ``reduced`` is joined back to ``slopes`` on the row key ``key``; then
    plateaus are tagged and their labels spread.
    """
    labels = reduced.select(*key, "extrema", "extrema_index")
    joined = slopes.join(labels, key, "left")
    return spread_plateau_labels(plateau_starts(joined, layout, x, diff), layout, x, diff)


def annotate_series(series: DataFrame, layout: SeriesLayout, x: str = "x", y: str = "y",
                    label: str = "extrema", index: str = "extrema_index") -> DataFrame:
    """Label every point of every peak and trough plateau, with a turn index.

    Join-free form of slope -> reduced turns -> plateau spreading: with ``s``
    the sign of the backward slope (null when zero or missing), a row is a
    peak when the last non-null ``s`` at or before it is positive and the
    first non-null ``s`` after it is negative, and a trough for the mirror
    case.  Each turn has exactly one labelled row with a non-null ``s`` (the
    row entering its plateau); the index counts those rows.
    Every input row is returned; unlabelled rows carry nulls.  A row whose x or y
    is null or NaN is unlabelled, and its neighbours are compared with each other.
    x may be a number, a date or a timestamp.
    """
    axis = axis_number(series, x)
    usable = is_number(axis) & is_number(y)
    s = series.withColumn("_axis", F.when(usable, axis)).withColumn("_value", F.when(usable, F.col(y)))
    s = scan(s, layout, x, [FillForward("_px", "_axis", inclusive=False), FillForward("_py", "_value", inclusive=False)])
    known = F.col("_axis").isNotNull() & F.col("_px").isNotNull()
    diff = F.when(known, slope_expr(F.col("_value") - F.col("_py"), F.col("_axis") - F.col("_px")))
    s = s.withColumn("_s", nonzero_sign(diff)).drop("_px", "_py", "_value")
    s = scan(s, layout, x, [FillForward("_a", "_s", inclusive=True), FillBackward("_b", "_s", inclusive=False)])
    s = s.withColumn(label, F.when(F.col("_axis").isNotNull(), _turn_label(F.col("_a"), F.col("_b")))).drop("_a", "_b", "_axis")
    entering = F.when(F.col(label).isNotNull() & F.col("_s").isNotNull(), F.lit(1))
    s = scan(s, layout, x, [RunningSum("_turns", entering, "rows")])
    s = s.withColumn(index, F.when(F.col(label).isNotNull(), F.col("_turns") - 1).cast("long"))
    return s.drop("_s", "_turns")
