"""Building detection series from plain tables: points, bars and event streams.

Detection needs one row per x within a series and numbers everywhere it
compares.  These builders remove copies, leave out x values that carry
conflicting values, and keep every decision a grouped aggregation or a join,
so no series has to be gathered in one place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.columns import is_number

POINT_STATUS = ["ok", "missing", "repeated_x"]


def validate_points(points: DataFrame, key: str = "point_id", by: str = "series_id",
                    x: str = "x", y: str = "y") -> DataFrame:
    """One row per distinct ``key`` with a ``status``.

    'missing' when x or y is null or NaN; otherwise 'repeated_x' when another
    distinct row of the same series has the same x and a usable y; else 'ok'.
    A repeated x never enters detection: a slope across it is undefined.
    """
    distinct = points.dropDuplicates([key])
    usable = is_number(x) & is_number(y)
    repeated = (distinct.where(usable).groupBy(by, x).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(by, x, F.lit(True).alias("_rep")))
    judged = distinct.join(repeated, [by, x], "left")
    status = F.when(~usable, F.lit("missing")).when(F.col("_rep"), F.lit("repeated_x")).otherwise(F.lit("ok"))
    return judged.withColumn("status", status).drop("_rep").select(*distinct.columns, "status")


def detection_points(rows: DataFrame, by: Sequence[str], x: str, values: Sequence[str]) -> DataFrame:
    """One row per (series, x) whose usable rows all agree on ``values``.

    Rows with a null or NaN axis or value are left out; copies count once; an
    x whose usable rows disagree is left out entirely.  Returns the key, x and
    the values.
    """
    usable = rows
    for c in [x, *values]:
        usable = usable.where(is_number(c))
    agreed = usable.groupBy(*by, x).agg(
        F.min(F.struct(*values)).alias("_lo"), F.max(F.struct(*values)).alias("_hi"))
    agreed = agreed.where(F.col("_lo") == F.col("_hi"))
    return agreed.select(*by, x, *[F.col(f"_lo.{v}").alias(v) for v in values])


def latest_revisions(bars: DataFrame) -> DataFrame:
    """The authoritative revision of every bar.

    Per (instrument, bar_interval, bar_start): the highest revision, then the
    latest published_at, then the greatest bar_id.  A partial aggregation, so
    publication order does not matter and no bar group is sorted.
    """
    cols = bars.columns
    best = bars.groupBy("instrument", "bar_interval", "bar_start").agg(
        F.max(F.struct("revision", "published_at", "bar_id", F.struct(*cols).alias("row"))).alias("_b"))
    return best.select("_b.row.*").select(*cols)
