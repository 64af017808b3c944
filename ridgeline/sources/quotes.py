"""Quote feed validation and the per-instrument bid/ask band series.

The raw quote log repeats redelivered messages, arrives late and out of order,
and carries codes and prices that cannot enter detection.  Everything here is
row-local or a grouped aggregation with partial aggregation, so a hot
instrument or a large group of copies never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import epoch_seconds

# The quote log as its feed declares it.
QUOTE_SCHEMA = ("tick_id bigint, instrument string, venue string, ts timestamp, received_at timestamp, "
                "bid double, ask double, bid_size bigint, ask_size bigint, condition string, source_file string")
QUOTE_COLUMNS = [column.split()[0] for column in QUOTE_SCHEMA.split(", ")]

# Reasons a quote cannot enter band detection, in the order they are tested.
REASONS = ["unknown_instrument", "missing_ts", "missing_price", "nonpositive_price", "crossed"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def normalise_code(c: str | Column) -> Column:
    """Instrument code as meant: surrounding white space removed, upper case."""
    v = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(v, F.lit(" \t\n\x0b\f\r")))


def judged_quotes(quotes: DataFrame, instruments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct tick_id with the normalised code and the first failing reason.

    ``code`` is the matched instruments code (null when unmatched) and
    ``reason`` is null for a valid quote.  Copies of a tick_id are identical,
    so any one of them stands for all.  With ``columns`` only those columns
    are kept, and copies are removed with a hash-based ``distinct``.
    """
    if columns:
        distinct = quotes.select(*columns).distinct()
    else:
        distinct = quotes.dropDuplicates(["tick_id"])
    return judged_copies(distinct, instruments)


def judged_copies(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """As ``judged_quotes``, with every copy of a quote kept.

    It saves a shuffle where the next step counts copies once anyway, as ``band_series`` does.
    """
    codes = instruments.select(F.col("instrument").alias("code"))
    judged = quotes.join(codes, normalise_code("instrument") == F.col("code"), "left")
    bid, ask = F.col("bid"), F.col("ask")
    missing = bid.isNull() | ask.isNull() | F.isnan(bid) | F.isnan(ask)
    reason = (F.when(F.col("code").isNull(), F.lit(REASONS[0]))
              .when(F.col("ts").isNull(), F.lit(REASONS[1]))
              .when(missing, F.lit(REASONS[2]))
              .when((bid <= 0) | (ask <= 0), F.lit(REASONS[3]))
              .when(bid > ask, F.lit(REASONS[4])))
    return judged.withColumn("reason", reason)


SERIES_COLUMNS = ["tick_id", "instrument", "ts", "bid", "ask"]


def clean_quotes(judged: DataFrame) -> DataFrame:
    """Valid quotes, with the instrument replaced by its matched code."""
    ok = judged.where(F.col("reason").isNull()).withColumn("instrument", F.col("code"))
    return ok.select(*[c for c in QUOTE_COLUMNS if c in judged.columns])


def quarantined_quotes(judged: DataFrame) -> DataFrame:
    """Rejected quotes with the first reason; the instrument is the raw text."""
    return judged.where(F.col("reason").isNotNull()).select("tick_id", "instrument", "ts", "bid", "ask", "reason")


def band_series(clean: DataFrame, by: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """One band point per (instrument, ts): the latest tick_id stamped at that time, however many copies it has.

    ``x`` is ts in epoch seconds, ``hi`` the ask and ``low`` the bid.  ``by``
    names the series key (the instrument, plus any grouping of its own).
    """
    latest = clean.groupBy(*by, "ts").agg(
        F.max("tick_id").alias("tick_id"), F.max_by("ask", "tick_id").alias("hi"), F.max_by("bid", "tick_id").alias("low"))
    return latest.select(*by, "ts", "tick_id", epoch_seconds("ts").alias("x"), "hi", "low")
