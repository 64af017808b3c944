"""Swing analytics over confirmed band turns of the quote log.

A turn is a band series row labelled by the band job; its price is the bid
(low) for a peak and the ask (hi) for a trough.  Legs join consecutive turns.
Matching against analyst marks is done as an ordered merge per (instrument,
kind): each mark looks up the nearest turn before and after it, so no pairs
are ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import MAXIMA, MINIMA, band_value
from ridgeline.operators.band_job import starting_candidates
from ridgeline.operators.ordered import (
    FillBackward, FillForward, Next, RunningSum, SeriesLayout, scan, split_by_size, union_parts,
)
from ridgeline.operators.pruning import prune_extrema
from ridgeline.plans.lineage import checkpoint
from ridgeline.plans.quote_jobs import labelled_parts, tick_parts, tick_series
from ridgeline.sources.quotes import read_table

MATCH_WINDOW_MICROS = 60_000_000


def _micros(c: str | Column) -> Column:
    return F.unix_micros((F.col(c) if isinstance(c, str) else c).cast("timestamp"))


def legs_of(turns: DataFrame, layout: SeriesLayout, x: str = "x") -> DataFrame:
    """One row per pair of consecutive turns of a series."""
    s = scan(turns, layout, x, [Next("_ets", "ts"), Next("_ek", "extrema"), Next("_ep", "price")])
    s = s.where(F.col("_ets").isNotNull())
    return s.select(
        *layout.by, F.col("ts").alias("start_ts"), F.col("_ets").alias("end_ts"),
        F.col("extrema").alias("start_kind"), F.col("_ek").alias("end_kind"),
        F.col("price").alias("start_price"), F.col("_ep").alias("end_price"),
        (F.col("_ep") - F.col("price")).alias("move"),
        ((_micros("_ets") - _micros("ts")) / F.lit(1_000_000.0)).alias("seconds"))


def _turn_parts(spark, tables):
    series, parts = labelled_parts(spark, tables)
    return series, [(df.where(F.col("extrema").isNotNull()), layout) for df, layout in parts]


def swing_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Legs between consecutive confirmed turns per instrument, with move and duration."""
    _, parts = _turn_parts(spark, tables)
    return union_parts([legs_of(df, layout) for df, layout in parts])


def hourly_leg_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """Per asset class and full UTC hour, the instruments in a rising, a falling and a flat leg.

    A leg covers the full hours from its start on and before its end, so an
    instrument counts once at most.  Hours that no leg covers have no row.
    """
    def first_hour_from(ts):
        return F.ceil(_micros(ts) / F.lit(3_600_000_000)).cast("long")

    legs = swing_legs(spark, tables).select(
        "instrument", "move", first_hour_from("start_ts").alias("_from"), (first_hour_from("end_ts") - 1).alias("_to"))
    hours = legs.where(F.col("_from") <= F.col("_to")).select(
        "instrument", "move", F.explode(F.sequence("_from", "_to")).alias("_hour"))
    classes = read_table(spark, tables, "instruments").select("instrument", "asset_class")
    counts = hours.join(classes, "instrument").groupBy("asset_class", "_hour").agg(
        F.count_if(F.col("move") > 0).alias("n_rising"), F.count_if(F.col("move") < 0).alias("n_falling"),
        F.count_if(F.col("move") == 0).alias("n_flat"))
    return counts.select("asset_class", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour_start"),
                         "n_rising", "n_falling", "n_flat")


def clearances_of(labelled: DataFrame, layout: SeriesLayout) -> DataFrame:
    """For each turn, the first later row that clears the spread, up to and including the next turn.

    A peak is cleared by an ask below its bid, a trough by a bid above its
    ask.  ``labelled`` holds every series row with ``extrema`` and ``price``.
    """
    rows = scan(labelled, layout, "x", [RunningSum("_n", F.lit(1))])
    is_turn = F.col("extrema").isNotNull()
    rows = scan(rows, layout, "x", [FillForward(
        "_turn", F.when(is_turn, F.struct("x", "extrema", "hi", "low")), inclusive=False)])
    clears = (((F.col("_turn.extrema") == MAXIMA) & (F.col("hi") < F.col("_turn.low")))
              | ((F.col("_turn.extrema") == MINIMA) & (F.col("low") > F.col("_turn.hi"))))
    first = rows.where(clears).groupBy(*layout.by, F.col("_turn.x").alias("x")).agg(
        F.min(F.struct("x", "ts", "_n", "hi", "low")).alias("_c"))
    turns = rows.where(is_turn).select(*layout.by, "x", "ts", "extrema", "price", "hi", "low", "_n")
    cost = F.when(F.col("extrema") == MAXIMA, F.col("low") - F.col("_c.low")).otherwise(F.col("_c.hi") - F.col("hi"))
    return turns.join(first, [*layout.by, "x"], "left").select(
        *layout.by, "ts", "extrema", "price", F.col("_c.ts").alias("cleared_ts"),
        ((_micros(F.col("_c.ts")) - _micros("ts")) / F.lit(1_000_000.0)).alias("seconds"),
        (F.col("_c._n") - F.col("_n")).cast("long").alias("n_quotes"), cost.alias("cost"))


def turn_clearance_delays(spark: SparkSession, tables: str) -> DataFrame:
    """When each confirmed turn could first be known from the quotes, and what that wait costs."""
    _, parts = labelled_parts(spark, tables)
    return union_parts([clearances_of(df, layout) for df, layout in parts])


def swing_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per instrument: series points, peaks, troughs, legs, and leg size and duration."""
    series, parts = _turn_parts(spark, tables)
    turns = union_parts([df.select("instrument", "extrema") for df, _ in parts])
    legs = union_parts([legs_of(df, layout) for df, layout in parts])
    points = series.groupBy("instrument").agg(F.count(F.lit(1)).alias("n_points"))
    kinds = turns.groupBy("instrument").agg(
        F.sum((F.col("extrema") == MAXIMA).cast("long")).alias("n_maxima"),
        F.sum((F.col("extrema") == MINIMA).cast("long")).alias("n_minima"))
    leg_stats = legs.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("n_legs"), F.avg(F.abs("move")).alias("mean_abs_move"),
        F.max(F.abs("move")).alias("max_abs_move"), F.avg("seconds").alias("mean_seconds"))
    out = points.join(kinds, "instrument", "left").join(leg_stats, "instrument", "left")
    return out.select(
        "instrument", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["n_points", "n_maxima", "n_minima", "n_legs"]],
        "mean_abs_move", "max_abs_move", "mean_seconds")


def daily_turn_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed peaks and troughs per instrument and UTC day."""
    _, parts = _turn_parts(spark, tables)
    turns = union_parts([df.select("instrument", "ts", "extrema") for df, _ in parts])
    day = F.date_from_unix_date(F.floor(_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return turns.groupBy("instrument", day.alias("day")).agg(
        F.sum((F.col("extrema") == MAXIMA).cast("long")).alias("n_maxima"),
        F.sum((F.col("extrema") == MINIMA).cast("long")).alias("n_minima"))


def latest_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Each instrument's most recent turn, its price and the number of series rows after it."""
    series, parts = _turn_parts(spark, tables)
    turns = union_parts([df.select("instrument", "ts", "extrema", "price") for df, _ in parts])
    latest = turns.groupBy("instrument").agg(F.max(F.struct("ts", "extrema", "price")).alias("_t")).select(
        "instrument", F.col("_t.ts").alias("ts"), F.col("_t.extrema").alias("extrema"),
        F.col("_t.price").alias("price"))
    after = (series.select("instrument", F.col("ts").alias("_sts")).join(latest.select("instrument", "ts"), "instrument")
             .where(F.col("_sts") > F.col("ts")).groupBy("instrument").agg(F.count(F.lit(1)).alias("n_after")))
    return latest.join(after, "instrument", "left").select(
        "instrument", "ts", "extrema", "price", F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after"))


def swing_amplitude_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per instrument: legs and approximate 10th, 50th and 90th percentiles of |move|."""
    legs = swing_legs(spark, tables)
    q = F.percentile_approx(F.abs("move"), [0.1, 0.5, 0.9], 10000)
    out = legs.groupBy("instrument").agg(F.count(F.lit(1)).alias("n_legs"), q.alias("_q"))
    return out.select("instrument", "n_legs", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q10", "q50", "q90"])])


def leg_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per asset class: legs and approximate median, 90th and 99th percentile durations."""
    legs = swing_legs(spark, tables)
    classes = read_table(spark, tables, "instruments").select("instrument", "asset_class")
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], 10000)
    out = legs.join(classes, "instrument").groupBy("asset_class").agg(F.count(F.lit(1)).alias("n_legs"), q.alias("_q"))
    return out.select("asset_class", "n_legs",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_seconds", "p90_seconds", "p99_seconds"])])


def _marks(spark, tables) -> DataFrame:
    kind = F.when(F.col("kind") == "peak", F.lit(MAXIMA)).when(F.col("kind") == "trough", F.lit(MINIMA))
    return read_table(spark, tables, "marked_turns").select("instrument", "ts", kind.alias("extrema")).distinct()


def match_marks(turns: DataFrame, marks: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: marks, matched marks, turns, matched turns, precision and recall.

    ``turns`` and ``marks`` both hold ``keys``, ``ts`` and ``extrema``.  A mark
    matches a turn of the same key and label within 60 seconds either way.
    Each row looks up the nearest row of the other side before and after it
    in one ordered pass, so dense marks or turns never multiply.
    """
    both = (turns.select(*keys, "extrema", _micros("ts").alias("_t"), F.lit(0).alias("_m"))
            .unionByName(marks.select(*keys, "extrema", _micros("ts").alias("_t"), F.lit(1).alias("_m"))))
    both = both.withColumn("_tx", F.col("_t").cast("double"))
    matched_parts = []
    for df, layout in split_by_size(both, [*keys, "extrema"], "_tx"):
        s = scan(df, layout, ["_t", "_m"], [
            FillForward("_pt", F.when(F.col("_m") == 0, F.col("_t"))),
            FillBackward("_nt", F.when(F.col("_m") == 0, F.col("_t")), inclusive=True),
            FillForward("_pm", F.when(F.col("_m") == 1, F.col("_t"))),
            FillBackward("_nm", F.when(F.col("_m") == 1, F.col("_t")), inclusive=True),
        ])
        other_before = F.when(F.col("_m") == 1, F.col("_pt")).otherwise(F.col("_pm"))
        other_after = F.when(F.col("_m") == 1, F.col("_nt")).otherwise(F.col("_nm"))
        near = ((F.col("_t") - other_before) <= MATCH_WINDOW_MICROS) | ((other_after - F.col("_t")) <= MATCH_WINDOW_MICROS)
        matched_parts.append(s.select(*keys, "_m", F.coalesce(near, F.lit(False)).alias("_hit")))
    matched = union_parts(matched_parts)
    counts = matched.groupBy(*keys).agg(
        F.sum((F.col("_m") == 1).cast("long")).alias("n_marks"),
        F.sum(((F.col("_m") == 1) & F.col("_hit")).cast("long")).alias("n_matched_marks"),
        F.sum((F.col("_m") == 0).cast("long")).alias("n_turns"),
        F.sum(((F.col("_m") == 0) & F.col("_hit")).cast("long")).alias("n_matched_turns"))
    return counts.select(
        *keys, "n_marks", "n_matched_marks", "n_turns", "n_matched_turns",
        F.when(F.col("n_turns") > 0, F.col("n_matched_turns") / F.col("n_turns")).alias("precision"),
        F.when(F.col("n_marks") > 0, F.col("n_matched_marks") / F.col("n_marks")).alias("recall"))


def marked_turn_match(spark: SparkSession, tables: str) -> DataFrame:
    """Per marked instrument: how many marks are found and how many turns are marked."""
    _, parts = _turn_parts(spark, tables)
    turns = union_parts([df.select("instrument", "ts", "extrema") for df, _ in parts])
    marks = _marks(spark, tables)
    marked = marks.select("instrument").distinct()
    result = match_marks(turns.join(marked, "instrument", "left_semi"), marks, ["instrument"])
    return result.join(marked, "instrument", "right").select(
        "instrument", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["n_marks", "n_matched_marks", "n_turns", "n_matched_turns"]],
        "precision", "recall")


def turns_at_distances(parts, distances: DataFrame, level: str) -> DataFrame:
    """Final turns of every series at several pruning distances, as independent runs.

    ``distances`` holds ``instrument``, ``level`` and ``_d``; candidates are
    found once and replicated per level, and each (instrument, level) stops
    its pruning on its own counts.
    """
    out = []
    for df, layout in parts:
        start = starting_candidates(df, layout).join(distances, "instrument")
        result = prune_extrema(start, layout.extend(level), distance="_d")
        out.append(result.extrema.select("instrument", level, "ts", "extrema", band_value().alias("price")))
    return union_parts(out)


def swing_ladder(spark: SparkSession, tables: str) -> DataFrame:
    """Band turns at four minimum-swing levels per instrument, doubling the distance each level."""
    swing = read_table(spark, tables, "instruments").where(F.col("min_swing").isNotNull())
    levels = swing.select("instrument", F.explode(F.array(*[F.lit(k) for k in range(4)])).alias("level"),
                          "min_swing")
    distances = levels.select("instrument", "level", (F.col("min_swing") * F.pow(F.lit(2.0), "level")).alias("_d"))
    series = checkpoint(tick_series(spark, tables).join(swing.select("instrument"), "instrument", "left_semi"))
    turns = turns_at_distances(tick_parts(spark, tables, series=series), distances, "level")
    return turns.select("instrument", F.col("level").cast("int"), "ts", "extrema", "price")


def min_swing_fit(spark: SparkSession, tables: str, max_k: int = 20) -> DataFrame:
    """Per marked instrument, the pruning distance k * tick_size whose turns best match the marks."""
    marks = _marks(spark, tables)
    marked = marks.select("instrument").distinct()
    ticks = read_table(spark, tables, "instruments").select("instrument", "tick_size").join(marked, "instrument", "right")
    grid = ticks.select("instrument", "tick_size", F.explode(F.sequence(F.lit(0), F.lit(max_k))).alias("k"))
    distances = grid.select("instrument", "k", (F.col("k") * F.col("tick_size")).alias("_d"))
    series = checkpoint(tick_series(spark, tables).join(marked, "instrument", "left_semi"))
    turns = turns_at_distances(tick_parts(spark, tables, series=series), distances, "k")
    marks_k = marks.join(grid.select("instrument", "k"), "instrument")
    scores = match_marks(turns, marks_k, ["instrument", "k"])
    scores = grid.join(scores, ["instrument", "k"], "left").select(
        "instrument", "k", (F.col("k") * F.col("tick_size")).alias("d"), "precision",
        "recall")
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    scores = scores.withColumn("f1", F.coalesce(f1, F.lit(0.0)))
    best = scores.groupBy("instrument").agg(
        F.max(F.struct("f1", (-F.col("k")).alias("nk"), "k", "d", "precision", "recall")).alias("_b"))
    return best.select("instrument", F.col("_b.k").cast("int").alias("k"), F.col("_b.d").alias("d"),
                       F.col("_b.f1").alias("f1"), F.col("_b.precision").alias("precision"),
                       F.col("_b.recall").alias("recall"))
