"""Studies of what prices do around confirmed turns: chart patterns and typical moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import MAXIMA, band_value
from ridgeline.operators.band_job import band_extrema
from ridgeline.operators.ordered import FillBackward, FillForward, Prev, SeriesLayout, scan, split_by_size, union_parts
from ridgeline.plans.lineage import checkpoint
from ridgeline.plans.quote_jobs import labelled_parts, tick_series
from ridgeline.sources.quotes import read_table

OFFSETS = (-240, -60, -15, -5, 5, 15, 60, 240)


def patterns_of(labelled: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Double tops and bottoms, and head-and-shoulders patterns, with the time of their breakout.

    ``labelled`` holds every series row with ``x``, ``ts``, ``hi``, ``low``, ``extrema``, the turn's ``price`` and
    the distance ``d`` within which prices count as level.  Three turns of alternating kinds are a "double" if the
    outer two are level.  Five are "head_shoulders" if the outer two are level and the middle one stands out from
    both by more than ``d``.  The neckline is the price nearest to the outer turns' side among the turns between
    them that face it: the lowest one for a top, the highest for a bottom.  The breakout is the first row after the
    last turn, up to and including the next one, whose whole band lies beyond the neckline.
    """
    steps = range(1, 5)
    turns = scan(labelled.where("extrema is not null"), layout, "x", [
        Prev(f"_{out}{k}", column, k) for k in steps for out, column in (("p", "price"), ("e", "extrema"), ("t", "ts"))])
    turns = turns.withColumns({"_p0": F.col("price"), "_e0": F.col("extrema")})
    price, kind, d = [F.col(f"_p{k}") for k in range(5)], [F.col(f"_e{k}") for k in range(5)], F.col("d")

    def pattern(name: str, first: int, stands_out: Column) -> Column:
        """The pattern from ``first`` turns before this one up to it, or null."""
        holds = stands_out & (F.abs(price[first] - price[0]) <= d)
        for k in range(first):
            holds = holds & (kind[k] != kind[k + 1])
        inner = [price[k] for k in range(1, first, 2)]
        low, high = (F.least(*inner), F.greatest(*inner)) if len(inner) > 1 else (inner[0], inner[0])
        return F.when(holds, F.struct(
            F.lit(name).alias("pattern"), F.col(f"_t{first}").alias("start_ts"), kind[first].alias("extrema"),
            F.when(kind[first] == MAXIMA, low).otherwise(high).alias("neckline")))

    head = F.when(kind[4] == MAXIMA, price[2] - F.greatest(price[4], price[0]) > d).otherwise(
        F.least(price[4], price[0]) - price[2] > d)
    found = F.array_compact(F.array(pattern("double", 2, F.lit(True)), pattern("head_shoulders", 4, head)))
    ends = turns.select(*layout.by, "x", F.col("ts").alias("end_ts"), found.alias("_found")).where(F.size("_found") > 0)
    rows = labelled.join(ends.drop("end_ts"), [*layout.by, "x"], "left")
    rows = scan(rows, layout, "x", [FillForward(
        "_turn", F.when(F.col("extrema").isNotNull(), F.struct("x", "_found")), inclusive=False)])
    after = rows.select(*layout.by, F.col("_turn.x").alias("x"), "ts", "hi", "low", F.explode("_turn._found").alias("_f"))
    beyond = F.when(F.col("_f.extrema") == MAXIMA, F.col("hi") < F.col("_f.neckline")).otherwise(
        F.col("low") > F.col("_f.neckline"))
    broken = after.where(beyond).groupBy(*layout.by, "x", F.col("_f.pattern").alias("pattern")).agg(F.min("ts").alias("broken_ts"))
    each = ends.select(*layout.by, "x", "end_ts", F.explode("_found").alias("_f")).select(
        *layout.by, "x", "end_ts", "_f.*")
    return each.join(broken, [*layout.by, "x", "pattern"], "left").select(
        *layout.by, "pattern", "start_ts", "end_ts", "extrema", "neckline", "broken_ts")


def chart_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Chart patterns among the swings of each instrument that has a minimum swing, which is also their distance."""
    swing = read_table(spark, tables, "instruments").where("min_swing is not null").select("instrument", F.col("min_swing").alias("d"))
    series = checkpoint(tick_series(spark, tables).join(swing, "instrument"))
    found = []
    for df, layout in split_by_size(series, ["instrument"], "x"):
        final = band_extrema(df, layout, min_distance="d").extrema.select("instrument", "x", "extrema")
        labelled = df.join(final, ["instrument", "x"], "left").withColumn("price", band_value())
        found.append(patterns_of(checkpoint(labelled), layout))
    return union_parts(found)


def moves_around(series: DataFrame, turns: DataFrame, offsets: tuple[int, ...] = OFFSETS) -> DataFrame:
    """The move in basis points from each turn's mid price to the price some minutes before or after it.

    ``series`` and ``turns`` hold ``instrument``, ``ts`` and ``mid``; turns also ``extrema``.  The price is that of
    the latest series row at or before the moment.  There is no move before an instrument's first row or after its
    last.  Moments are merged into the ordered series, so no pairs of rows are formed.
    """
    rows = series.select("instrument", F.unix_micros("ts").alias("_t"), "mid", F.lit(0).alias("_asked"))
    asked = turns.select("instrument", "extrema", F.col("mid").alias("_own"), F.unix_micros("ts").alias("_turn"),
                         F.explode(F.array(*map(F.lit, offsets))).alias("offset_minutes"))
    asked = asked.withColumns({"_t": F.col("_turn") + F.col("offset_minutes").cast("long") * 60_000_000, "_asked": F.lit(1)})
    both = checkpoint(rows.unionByName(asked.drop("_turn"), allowMissingColumns=True))
    known = F.when(F.col("_asked") == 0, F.struct("_t", "mid"))
    out = []
    for df, layout in split_by_size(both, ["instrument"], "_t"):
        s = scan(df, layout, ["_t", "_asked"], [FillForward("_last", known), FillBackward("_next", known)])
        within = F.col("_next").isNotNull() | (F.col("_last._t") == F.col("_t"))
        move = 10000 * (F.col("_last.mid") / F.col("_own") - 1)
        out.append(s.where((F.col("_asked") == 1) & F.col("_last").isNotNull() & within).select(
            "instrument", "extrema", "offset_minutes", move.alias("move_bp")))
    return union_parts(out)


def price_around_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Typical moves from four hours before to four hours after peaks and troughs, by asset class."""
    series, parts = labelled_parts(spark, tables)
    mid = ((F.col("hi") + F.col("low")) / 2).alias("mid")
    turns = union_parts([df.where("extrema is not null").select("instrument", "ts", "extrema", mid) for df, _ in parts])
    classes = read_table(spark, tables, "instruments").select("instrument", "asset_class")
    moves = moves_around(series.select("instrument", "ts", mid), turns).join(classes, "instrument")
    quartiles = F.percentile_approx("move_bp", [0.25, 0.5, 0.75], 10_000)
    out = moves.groupBy("asset_class", "extrema", "offset_minutes").agg(F.count("*").alias("n_turns"), quartiles.alias("_q"))
    return out.select("asset_class", "extrema", "offset_minutes", "n_turns",
                      *[F.col("_q")[k].alias(name) for k, name in enumerate(["p25_bp", "p50_bp", "p75_bp"])])
