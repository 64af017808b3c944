"""CSV files of any shape as records: columns are found by their header names, whatever their order.

Files of one folder may have different columns.  A record keeps its fields as text, in the
order of its file, so that everything can be written out again as it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans.lineage import checkpoint

# Spark's reader takes quotes within a quoted field as doubled ones with this escape character.
_FORMAT = {"quote": '"', "escape": '"', "lineSep": "\n", "multiLine": True, "recursiveFileLookup": True, "mode": "PERMISSIVE"}


def read_records(spark: SparkSession, path: str, name: Column | None = None) -> DataFrame:
    """All records of the CSV files below ``path``, plain or gzip, each with its file's header.

    Returns ``file_name`` (``name``, an expression over the full path in column ``path``, or that path),
    ``position`` (rises along a file), ``header`` and ``fields`` (arrays of text, equally long).  The first
    record of a file is its header.  Fields may hold commas, quotes and line breaks.  A record with fewer fields
    than the header ends in nulls; surplus fields stay in the last one, with their commas.  Empty fields and
    blank lines count as absent.  The records are written once, as every use reads them again.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    width = lines.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    columns = [f"_c{k}" for k in range(width)]
    rows = spark.read.options(**_FORMAT).schema(", ".join(f"{c} string" for c in columns)).csv(path)
    rows = checkpoint(rows.select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("position"),
                                  F.array(*columns).alias("fields")))
    first = rows.groupBy("path").agg(F.min("position").alias("first"), F.min_by("fields", "position").alias("header"))
    names = F.transform(F.filter("header", lambda h: h.isNotNull()),
                        lambda h: F.trim(F.regexp_replace(F.regexp_replace(h, "^﻿", ""), "\r$", "")))
    records = rows.join(first.select("path", "first", names.alias("header")), "path").where("position > first")
    n = F.size("header")
    surplus = F.slice("fields", n + 1, F.greatest(F.lit(width) - n, F.lit(0)))
    last = F.array_join(F.concat(F.array(F.coalesce(F.get("fields", n - 1), F.lit(""))), F.array_compact(surplus)), ",")
    whole = F.when(F.size(F.array_compact(surplus)) > 0, F.concat(F.slice("fields", 1, n - 1), F.array(last))).otherwise(
        F.slice("fields", 1, n))
    return records.select((F.col("path") if name is None else name).alias("file_name"), "position", "header", whole.alias("fields"))


def field(name: str) -> Column:
    """The text of a record's field under the header ``name``; null if its file has no such column."""
    at = F.array_position("header", F.lit(name))
    return F.when(at > 0, F.get("fields", F.greatest(at - 1, F.lit(0)).cast("int")))


def axis_value(text: Column) -> Column:
    """A number as it is, a date or timestamp as seconds since 1970; null for any other text."""
    moment = F.unix_micros(text.try_cast("timestamp")) / F.lit(1_000_000.0)
    return F.coalesce(finite(text), moment)


def finite(text: Column) -> Column:
    """The finite number that a text states, or null."""
    value = F.trim(text).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def csv_line(fields: str | Column) -> Column:
    """An array of texts as one CSV line; fields are quoted where a reader would need it."""
    def one(text: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike(r'[",\r\n]|^\s|\s$'), quoted).otherwise(F.coalesce(text, F.lit("")))

    return F.array_join(F.transform(fields, one), ",")


def write_records(records: DataFrame, path: str, order: list[Column]) -> None:
    """Write one CSV file with its own header for each ``file_name``, records in ``order``.

    ``records`` has ``file_name``, ``header`` and ``fields``.  Files go to ``<path>/file_name=<name>/`` and
    replace what is there; outputs of other files stay.
    """
    lines = records.select("file_name", F.lit(1).alias("_rank"), csv_line("fields").alias("value"),
                           *[o.alias(f"_o{k}") for k, o in enumerate(order)])
    headers = records.groupBy("file_name").agg(F.first("header").alias("header"))
    heads = headers.select("file_name", F.lit(0).alias("_rank"), csv_line("header").alias("value"))
    ranked = [F.col(f"_o{k}").asc_nulls_last() for k in range(len(order))]
    both = lines.unionByName(heads, allowMissingColumns=True).repartition("file_name")
    (both.sortWithinPartitions("file_name", "_rank", *ranked).select("file_name", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").text(path))
