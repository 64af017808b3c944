"""Structured Streaming jobs over a landing folder of quote log files.

Messages are validated as in the batch jobs.  Redelivered copies are suppressed,
however late they arrive, by the ids of the quotes that earlier batches have
written, so no executor holds all ids in memory.  Each micro-batch writes into fresh folders
and then logs them under its batch id; readers take one logged folder per
batch id, so a batch replayed after a restart is neither lost nor counted
twice, nothing is overwritten, and progress resumes from the checkpoint
folder.

Turn streams keep the accepted quotes as their per-instrument state and, for
each micro-batch, relabel only the instruments it touched over everything
received so far; the turn table is replaced for those instruments, so labels
that a late quote changes are revised or withdrawn.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ridgeline.operators.band_job import band_extrema_parts
from ridgeline.operators.ordered import split_by_size, union_parts
from ridgeline.operators.points import annotate_series
from ridgeline.plans.keyed_tables import KeyedHistory, KeyedTable, touched_parts
from ridgeline.plans.lineage import checkpoint as save, scratch_tables
from ridgeline.sources.quotes import (
    QUOTE_COLUMNS, QUOTE_SCHEMA, SERIES_COLUMNS, band_series, clean_quotes, judged_copies, judged_quotes, quarantined_quotes,
)

# The accepted quotes that turn streams keep, with the columns of ``SERIES_COLUMNS``.
STATE_SCHEMA = "tick_id bigint, instrument string, ts timestamp, bid double, ask double"

TABLE_SCHEMAS = {
    "band": "instrument string, ts timestamp, tick_id bigint, hi double, low double, extrema string",
    "mid": "instrument string, ts timestamp, mid double, extrema string, extrema_index bigint",
    "latest": "instrument string, ts timestamp, extrema string, price double, n_after bigint",
}


def quote_stream(spark: SparkSession, landing: str, files_per_batch: int = 1,
                 columns: list[str] = QUOTE_COLUMNS) -> DataFrame:
    """The quote log as a stream of landed files, oldest first, with its copies; only ``columns`` are read."""
    stream = (spark.readStream.schema(QUOTE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False).parquet(landing))
    return stream.select(*columns)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    folder = f"{path}/b{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def _log_batch(spark: SparkSession, path: str, batch_id: int, folders: dict[str, str]) -> None:
    rows = [(batch_id, name, folder) for name, folder in folders.items()]
    spark.createDataFrame(rows, "batch long, output string, folder string").write.mode("append").parquet(
        f"{path}/_batches")


def _read_batches(spark: SparkSession, path: str, output: str, schema: str, before: int | None = None) -> DataFrame:
    """One logged folder per batch id of ``output``, of batches ``before`` that id if given; a replayed batch wrote the same rows twice."""
    try:
        log = spark.read.parquet(f"{path}/_batches").where(F.col("output") == output)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    log = log if before is None else log.where(F.col("batch") < before)
    folders = [r["folder"] for r in log.groupBy("batch").agg(F.max("folder").alias("folder")).collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def start_quarantine(spark: SparkSession, landing: str, instruments: DataFrame, output: str, checkpoint: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Validate quotes continuously: clean quotes to ``output/clean``, rejects to ``output/quarantine``."""
    out = output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = [_read_batches(spark, out, name, "tick_id bigint", batch_id) for name in ("clean", "quarantine")]
        seen = seen[0].union(seen[1]).withColumnRenamed("tick_id", "_seen")
        fresh = batch.join(seen, F.col("tick_id").eqNullSafe(F.col("_seen")), "left_anti")
        judged = judged_quotes(fresh, instruments).persist()
        folders = {"clean": _write_batch(clean_quotes(judged), f"{out}/clean", batch_id),
                   "quarantine": _write_batch(quarantined_quotes(judged), f"{out}/quarantine", batch_id)}
        _log_batch(spark, out, batch_id, folders)
        judged.unpersist()

    writer = quote_stream(spark, landing, files_per_batch).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Everything the quarantine stream has rejected so far."""
    return _read_batches(spark, output.rstrip("/"), "quarantine",
                         "tick_id bigint, instrument string, ts timestamp, bid double, ask double, reason string")


def read_clean(spark: SparkSession, output: str) -> DataFrame:
    """Everything the quarantine stream has accepted so far."""
    return _read_batches(spark, output.rstrip("/"), "clean", QUOTE_SCHEMA)


def _band_rows(series: DataFrame) -> DataFrame:
    final = band_extrema_parts(split_by_size(series, ["instrument"], "x")).extrema
    return series.join(final.select("instrument", "x", "extrema"), ["instrument", "x"])


def turn_rows(clean: DataFrame, kind: str) -> DataFrame:
    """The turn table rows of ``kind`` ('band', 'mid' or 'latest') for the given clean quotes."""
    # Written once, as the size check, the detection and the last join all read it.
    series = save(band_series(clean))
    if kind == "band":
        return _band_rows(series).select("instrument", "ts", "tick_id", "hi", "low", "extrema")
    if kind == "mid":
        series = series.select("instrument", "ts", "x", ((F.col("hi") + F.col("low")) / 2).alias("mid"))
        labelled = union_parts([annotate_series(df, layout, "x", "mid")
                                for df, layout in split_by_size(series, ["instrument"], "x")])
        return labelled.where(F.col("extrema").isNotNull()).select("instrument", "ts", "mid", "extrema", "extrema_index")
    turns = _band_rows(series).withColumn(
        "price", F.when(F.col("extrema") == "maxima", F.col("low")).otherwise(F.col("hi")))
    latest = turns.groupBy("instrument").agg(F.max(F.struct("ts", "extrema", "price")).alias("_t")).select(
        "instrument", F.col("_t.ts").alias("ts"), F.col("_t.extrema").alias("extrema"), F.col("_t.price").alias("price"))
    after = (series.select("instrument", F.col("ts").alias("_sts")).join(latest.select("instrument", "ts"), "instrument")
             .where(F.col("_sts") > F.col("ts")).groupBy("instrument").agg(F.count(F.lit(1)).alias("n_after")))
    return latest.join(after, "instrument", "left").select(
        "instrument", "ts", "extrema", "price", F.coalesce("n_after", F.lit(0)).cast("long").alias("n_after"))


def _turn_table(spark: SparkSession, output: str, kind: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/turns", TABLE_SCHEMAS[kind], ["instrument"])


def start_turns(spark: SparkSession, landing: str, instruments: DataFrame, output: str, checkpoint: str,
                kind: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Maintain a turn table of ``kind`` continuously as quotes arrive.

    Accepted quotes are appended per micro-batch to ``output/quotes`` (the
    per-instrument state, with the columns that detection needs); the instruments a batch touches are relabelled over
    all quotes accepted so far and replace their rows in the table at
    ``output/turns``.  Both are stored in parts by instrument, and a batch reads
    and writes only the parts it touches.  A replayed batch id is skipped.
    """
    out = output.rstrip("/")
    table = _turn_table(spark, out, kind)
    state = KeyedHistory(spark, f"{out}/quotes", STATE_SCHEMA, ["instrument"])

    def write(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.applied():
            return
        with scratch_tables(spark):
            # Copies stay, as a series counts them once.
            clean = save(clean_quotes(judged_copies(batch, instruments)))
            touched = save(clean.select("instrument").distinct())
            state.append(clean)
            so_far = state.read(touched_parts(touched, ["instrument"])).join(touched, "instrument", "left_semi")
            table.replace(touched, turn_rows(so_far, kind), str(batch_id))

    writer = quote_stream(spark, landing, files_per_batch, SERIES_COLUMNS).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_turns(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """The turn table as of the last committed micro-batch."""
    return _turn_table(spark, output.rstrip("/"), kind).read()
