"""Peak and trough jobs over published price bars (the ``price_bars`` table).

A series is one (instrument, bar_interval) ordered by bar_start.  Corrections
are resolved first: only the authoritative revision of each bar is labelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import epoch_seconds, is_number
from ridgeline.operators.band_job import band_extrema_parts
from ridgeline.operators.ordered import split_by_size, union_parts
from ridgeline.operators.points import annotate_series
from ridgeline.plans.lineage import checkpoint, written
from ridgeline.sources.quotes import read_table
from ridgeline.sources.series import latest_revisions

SERIES_KEY = ["instrument", "bar_interval"]


def latest_bar_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """The authoritative revision of every bar, all columns unchanged."""
    return latest_revisions(read_table(spark, tables, "price_bars"))


def label_bar_bands(bars: DataFrame) -> DataFrame:
    """Latest bars with the band label of their (instrument, bar_interval) series.

    Bars with a null or NaN high or low, or high below low, stay out of the
    series and are returned unlabelled.  ``bars`` is read several times, so it
    should be a written table.
    """
    usable = is_number("high") & is_number("low") & (F.col("high") >= F.col("low"))
    series = bars.where(usable).select(
        "bar_id", *SERIES_KEY, epoch_seconds("bar_start").alias("x"),
        F.col("high").alias("hi"), F.col("low").alias("low"))
    final = band_extrema_parts(split_by_size(series, SERIES_KEY, "x")).extrema
    labels = final.select("bar_id", "extrema")
    return bars.join(labels, "bar_id", "left").select(
        "bar_id", *SERIES_KEY, "bar_start", "high", "low", "extrema")


def annotate_bar_bands(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every latest bar with the confirmed band label of its series, as a table written to ``output``."""
    latest = latest_bar_revisions(spark, tables).select("bar_id", *SERIES_KEY, "bar_start", "high", "low")
    return written(spark, lambda: label_bar_bands(checkpoint(latest)), "annotated-bars", output)


def bar_swing_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Swing legs between consecutive confirmed band turns of each instrument and interval's bars.

    A turn's price is the bar's low for a peak and its high for a trough; a
    leg joins consecutive turns of one series, with the price move and the
    duration in seconds.
    """
    from ridgeline.plans.swing_jobs import legs_of

    bars = checkpoint(latest_bar_revisions(spark, tables).select(*SERIES_KEY, "bar_start", "high", "low"))
    usable = is_number("high") & is_number("low") & (F.col("high") >= F.col("low"))
    series = bars.where(usable).select(
        *SERIES_KEY, F.col("bar_start").alias("ts"), epoch_seconds("bar_start").alias("x"),
        F.col("high").alias("hi"), F.col("low").alias("low"))
    legs = []
    for df, layout in split_by_size(series, SERIES_KEY, "x"):
        final = band_extrema_parts([(df, layout)]).extrema
        turns = df.join(final.select(*SERIES_KEY, "x", "extrema"), [*SERIES_KEY, "x"]).withColumn(
            "price", F.when(F.col("extrema") == "maxima", F.col("low")).otherwise(F.col("hi")))
        legs.append(legs_of(turns, layout))
    return union_parts(legs)


def annotate_bar_closes(spark: SparkSession, tables: str) -> DataFrame:
    """Every latest bar with the peak or trough plateau label of its closing prices."""
    bars = checkpoint(latest_bar_revisions(spark, tables).select("bar_id", *SERIES_KEY, "bar_start", "close"))
    series = bars.where(is_number("close")).select(
        "bar_id", *SERIES_KEY, epoch_seconds("bar_start").alias("x"), F.col("close").alias("y"))
    labelled = union_parts([annotate_series(df, layout).select("bar_id", "extrema", "extrema_index")
                            for df, layout in split_by_size(series, SERIES_KEY, "x")])
    return bars.join(labelled, "bar_id", "left").select(
        "bar_id", *SERIES_KEY, "bar_start", "close", "extrema", "extrema_index")


# -- Reference SQL (DuckDB, tables registered as views by name) -------------

LATEST_BAR_REVISIONS_SQL = """
SELECT bar_id, instrument, bar_interval, bar_start, open, high, low, close, volume, trade_count, revision, published_at
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY instrument, bar_interval, bar_start
                           ORDER BY revision DESC, published_at DESC, bar_id DESC) = 1"""

ANNOTATE_BAR_CLOSES_SQL = f"""WITH latest AS ({LATEST_BAR_REVISIONS_SQL}),
s AS (SELECT bar_id, instrument, bar_interval, epoch_us(bar_start) / 1e6 AS x, close AS y
      FROM latest WHERE close IS NOT NULL AND NOT isnan(close)),
d AS (SELECT *, (y - lag(y) OVER w) / (x - lag(x) OVER w) AS diff
      FROM s WINDOW w AS (PARTITION BY instrument, bar_interval ORDER BY x)),
g AS (SELECT *, CASE WHEN diff > 0 THEN 1 WHEN diff < 0 THEN -1 END AS sg FROM d),
ab AS (SELECT *, last_value(sg IGNORE NULLS) OVER (PARTITION BY instrument, bar_interval ORDER BY x
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
                 first_value(sg IGNORE NULLS) OVER (PARTITION BY instrument, bar_interval ORDER BY x
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b FROM g),
l AS (SELECT *, CASE WHEN a > 0 AND b < 0 THEN 'maxima' WHEN a < 0 AND b > 0 THEN 'minima' END AS extrema FROM ab),
i AS (SELECT bar_id, extrema,
             CASE WHEN extrema IS NOT NULL THEN sum(CASE WHEN extrema IS NOT NULL AND sg IS NOT NULL THEN 1 ELSE 0 END)
                  OVER (PARTITION BY instrument, bar_interval ORDER BY x ROWS UNBOUNDED PRECEDING) - 1 END AS extrema_index
      FROM l)
SELECT b.bar_id, b.instrument, b.bar_interval, b.bar_start, b.close, i.extrema, i.extrema_index
FROM latest b LEFT JOIN i ON b.bar_id = i.bar_id"""
