"""Peak and trough jobs over the shared ``events`` table.

Events are not market data, but the same detection answers "where does a value
peak and dip": per user over time, or along one long series ordered by event
id.  Rows equal in all columns count as one point; an x carrying different
values is left out; every input row is returned, left-out rows unlabelled.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import epoch_seconds_of, is_number
from ridgeline.operators.band_job import band_extrema_parts
from ridgeline.operators.ordered import split_by_size, union_parts
from ridgeline.operators.points import annotate_series
from ridgeline.plans.lineage import checkpoint
from ridgeline.sources.quotes import read_table
from ridgeline.sources.series import detection_points


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "events")


def _point_labels(rows: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """Labels per (by, x) of the point series built from ``rows``."""
    # Written once, as the size check and the labelling both read it.
    series = checkpoint(detection_points(rows, by, x, [y]))
    return union_parts([annotate_series(df, layout, x, y).select(*by, x, "extrema", "extrema_index")
                        for df, layout in split_by_size(series, by, x)])


def _band_labels(rows: DataFrame, by: list[str], x: str) -> DataFrame:
    """Band labels per (by, x) of the band series built from ``rows``."""
    series = checkpoint(detection_points(rows, by, x, ["hi", "low"]))
    final = band_extrema_parts(split_by_size(series, by, x), x=x).extrema
    return final.select(*by, x, "extrema")


def _attach(rows: DataFrame, labels: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Left-join labels on keys that may be null (a null key never matches).

    A row that was left out for a null or NaN value stays unlabelled, even where another row has its x.
    """
    usable = reduce(and_, map(is_number, values))
    joined = rows.join(labels, keys, "left")
    return joined.withColumns({c: F.when(usable, F.col(c)) for c in labels.columns if c not in keys})


def user_value_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with the peak or trough label of its user's value series over time."""
    events = _events(spark, tables)
    rows = events.withColumn("_x", epoch_seconds_of(events, "ts"))
    keyed = rows.where(F.col("user_id").isNotNull())
    labels = _point_labels(keyed, ["user_id"], "_x", "value")
    return _attach(rows, labels, ["user_id", "_x"], ["value"]).select(
        "event_id", "user_id", "ts", "value", "extrema", "extrema_index")


def event_step_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with the point label of one long series of stepped values by event id."""
    rows = _events(spark, tables).select(
        "event_id", F.col("event_id").cast("double").alias("_x"),
        # Spark's floor makes 0 of NaN.
        F.when(F.isnan("value"), F.col("value")).otherwise(F.floor(F.col("value") / 25)).cast("double").alias("y"))
    labels = _point_labels(rows, [], "_x", "y")
    return _attach(rows, labels, ["_x"], ["y"]).select("event_id", "y", "extrema", "extrema_index")


def _event_bands(rows: DataFrame) -> DataFrame:
    spread = F.lit(5) + F.lit(2) * (F.col("user_id") % 10)
    return rows.select(
        "event_id", "event_type", F.col("event_id").cast("double").alias("_x"),
        (F.col("value") + spread).cast("double").alias("hi"), (F.col("value") - spread).cast("double").alias("low"))


def event_quote_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with the band label of one long stand-in quote series by event id."""
    rows = _event_bands(_events(spark, tables))
    labels = _band_labels(rows, [], "_x")
    return _attach(rows, labels, ["_x"], ["hi", "low"]).select("event_id", "hi", "low", "extrema")


def keyed_event_quote_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with the band label of its event type's stand-in quote series."""
    rows = _event_bands(_events(spark, tables))
    labels = _band_labels(rows.where(F.col("event_type").isNotNull()), ["event_type"], "_x")
    return _attach(rows, labels, ["event_type", "_x"], ["hi", "low"]).select("event_id", "event_type", "hi", "low", "extrema")


# -- Reference SQL (DuckDB, tables registered as views by name) -------------

_POINT_LABELS_SQL = """
g AS (SELECT *, CASE WHEN diff > 0 THEN 1 WHEN diff < 0 THEN -1 END AS sg FROM (
        SELECT *, (y - lag(y) OVER w) / (x - lag(x) OVER w) AS diff
        FROM pts WINDOW w AS (PARTITION BY k ORDER BY x))),
ab AS (SELECT *, last_value(sg IGNORE NULLS) OVER (PARTITION BY k ORDER BY x
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
                 first_value(sg IGNORE NULLS) OVER (PARTITION BY k ORDER BY x
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b FROM g),
l AS (SELECT *, CASE WHEN a > 0 AND b < 0 THEN 'maxima' WHEN a < 0 AND b > 0 THEN 'minima' END AS extrema FROM ab),
lab AS (SELECT k, x, extrema,
               CASE WHEN extrema IS NOT NULL THEN sum(CASE WHEN extrema IS NOT NULL AND sg IS NOT NULL THEN 1 ELSE 0 END)
                    OVER (PARTITION BY k ORDER BY x ROWS UNBOUNDED PRECEDING) - 1 END AS extrema_index FROM l)
"""

USER_VALUE_TURNS_SQL = f"""WITH ev AS (SELECT *, epoch_us(ts) / 1e6 AS x FROM events),
pts AS (SELECT user_id AS k, x, min(value) AS y FROM ev
        WHERE user_id IS NOT NULL AND x IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
        GROUP BY user_id, x HAVING min(value) = max(value)),
{_POINT_LABELS_SQL}
SELECT e.event_id, e.user_id, e.ts, e.value, lab.extrema, lab.extrema_index
FROM ev e LEFT JOIN lab ON e.user_id = lab.k AND e.x = lab.x
    AND e.value IS NOT NULL AND NOT isnan(e.value)"""

EVENT_STEP_TURNS_SQL = f"""WITH ev AS (SELECT event_id, CAST(event_id AS DOUBLE) AS x,
                                CAST(floor(value / 25) AS DOUBLE) AS y FROM events),
pts AS (SELECT 0 AS k, x, min(y) AS y FROM ev WHERE y IS NOT NULL AND NOT isnan(y)
        GROUP BY x HAVING min(y) = max(y)),
{_POINT_LABELS_SQL}
SELECT e.event_id, e.y, lab.extrema, lab.extrema_index FROM ev e LEFT JOIN lab ON e.x = lab.x
    AND e.y IS NOT NULL AND NOT isnan(e.y)"""
