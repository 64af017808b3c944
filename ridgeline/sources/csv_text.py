"""Reading landed CSV series files held as text lines, and writing series as CSV.

Landed files arrive as rows of ``(file_name, line_no, line)``.  Lines are
cleaned (trailing carriage return, leading byte-order mark), blank and ``#``
lines are ignored, and the first remaining line of a file is its header when
its first field is the axis name.  Fields split on commas and lose surrounding
spaces and one pair of double quotes.  All of it is column expressions plus
per-file aggregations, so a large file is never gathered in one place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Type names reported by schema inference, from narrowest to widest.
TYPE_NAMES = ["int", "bigint", "double", "string"]

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_text_lines(spark, path: str, name: Column | None = None) -> DataFrame:
    """Lines of all text files below ``path``, plain or gzip, as ``file_name``, ``line_no`` and ``line``.

    ``name`` gives a file's name from its full path, column ``path``; without
    it the path is the name.  ``line_no`` rises with the position in the file
    but may skip numbers where a large file is read in several splits.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    lines = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    # A line has one byte at least, so the numbers of one split end before the next one begins.
    first = F.min("_id").over(Window.partitionBy("path", "_block"))
    return lines.select((F.col("path") if name is None else name).alias("file_name"),
                        (F.col("_block") + F.col("_id") - first + 1).alias("line_no"), "line")


def _field(f: Column) -> Column:
    """A field without surrounding spaces and one pair of surrounding double quotes."""
    t = F.trim(f)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def _kept_and_first(lines: DataFrame, header: bool | None, axis: str) -> tuple[DataFrame, DataFrame]:
    """The lines that count with their fields, and one row per file for the first of them."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r$", ""), r"^\uFEFF", "")
    kept = lines.select("file_name", "line_no", text.alias("_text")).where(
        (F.trim("_text") != "") & ~F.col("_text").startswith("#"))
    kept = kept.select("file_name", "line_no", F.transform(F.split("_text", ","), _field).alias("fields"))
    first = kept.groupBy("file_name").agg(F.min(F.struct("line_no", "fields")).alias("_first"))
    is_header = F.get(F.col("_first.fields"), 0) == F.lit(axis) if header is None else F.lit(bool(header))
    return kept, first.select(
        "file_name", F.col("_first.line_no").alias("_first_line"),
        F.when(is_header, F.col("_first.fields")).alias("header_fields"),
        F.size("_first.fields").alias("n_columns"))


def clean_lines(lines: DataFrame, header: bool | None = None, axis: str = "x") -> DataFrame:
    """Data lines of every file with their split ``fields``.

    Returns ``file_name, line_no, fields, header_fields, n_columns``.  With
    ``header=None`` the first remaining line is a header when its first field
    equals ``axis``; ``True``/``False`` force the choice.
    """
    kept, first = _kept_and_first(lines, header, axis)
    data = kept.join(first, "file_name")
    data = data.where(~(F.col("header_fields").isNotNull() & (F.col("line_no") == F.col("_first_line"))))
    return data.select("file_name", "line_no", "fields", "header_fields", "n_columns")


def _type_rank(v: Column) -> Column:
    as_long = v.try_cast("long")
    is_int = v.rlike(_INT)
    return (F.when(is_int & as_long.between(-(2 ** 31), 2 ** 31 - 1), F.lit(0))
            .when(is_int & as_long.isNotNull(), F.lit(1))
            .when(v.rlike(_DECIMAL) | (v == "NaN"), F.lit(2))
            .otherwise(F.lit(3)))


def infer_schema(lines: DataFrame, header: bool | None = None, axis: str = "x") -> DataFrame:
    """Column names and types per file, as a CSV reader with type inference would see them.

    A column is int if every non-empty value is a 32-bit integer, bigint if
    64-bit, double if every value is a decimal number or NaN, else string;
    empty values do not vote and a column without values is string.
    """
    data = clean_lines(lines, header, axis)
    cells = data.select("file_name", "n_columns", F.posexplode("fields").alias("position", "value"))
    votes = (cells.where((F.col("position") < F.col("n_columns")) & (F.col("value") != ""))
             .groupBy("file_name", "position").agg(F.max(_type_rank(F.col("value"))).alias("_rank")))
    # From the first lines, so that a file with only a header is there too.
    files = _kept_and_first(lines, header, axis)[1]
    positions = files.select("file_name", "header_fields",
                             F.explode(F.sequence(F.lit(0), F.col("n_columns") - 1)).alias("position"))
    out = positions.join(votes, ["file_name", "position"], "left")
    names = F.coalesce(F.get(F.col("header_fields"), F.col("position")), F.concat(F.lit("_c"), F.col("position").cast("string")))
    types = F.element_at(F.array(*[F.lit(t) for t in TYPE_NAMES]), F.coalesce(F.col("_rank"), F.lit(3)) + 1)
    return out.select("file_name", F.col("position").cast("int"), names.alias("column_name"), types.alias("data_type"))


def parse_series(lines: DataFrame, header: bool | None = None, axis: str = "x", extra: str | None = None) -> DataFrame:
    """Typed rows of band (``/band_``) and point (``/point_``) files, with a status.

    'ok' when the line has the expected field count (2 for points, 3 or 4 for
    bands) and x and the values are finite decimal numbers; else 'bad' with
    all numbers null.  Returns ``file_name, line_no, x, hi, low, y, status``
    and, if ``extra`` names a column for it, the text of a band's fourth field
    (null when it is empty or absent).
    """
    data = clean_lines(lines, header, axis)
    band = F.col("file_name").contains("/band_")
    point = F.col("file_name").contains("/point_")
    data = data.where(band | point)
    n = F.size("fields")
    f = [F.get(F.col("fields"), i) for i in range(3)]
    nums = [F.when(v.rlike(_DECIMAL), v.cast("double")) for v in f]
    finite = [F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)) for x in nums]
    ok_point = point & (n == 2) & finite[0] & finite[1]
    ok_band = band & ((n == 3) | (n == 4)) & finite[0] & finite[1] & finite[2]
    ok = ok_point | ok_band
    return data.select(
        "file_name", F.col("line_no").cast("long"),
        F.when(ok, nums[0]).alias("x"),
        F.when(ok_band, nums[1]).alias("hi"),
        F.when(ok_band, nums[2]).alias("low"),
        F.when(ok_point, nums[1]).alias("y"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        *([F.when(ok_band & (F.get("fields", 3) != ""), F.get("fields", 3)).alias(extra)] if extra else []))


def read_series_csv(spark, path: str, header: bool = True, schema: str | None = None) -> DataFrame:
    """Read CSV files with an optional header, inferring types unless a schema is given."""
    reader = spark.read.option("header", header)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_series_csv(df: DataFrame, path: str, key: str, order: Sequence[str | Column],
                     columns: Sequence[str]) -> None:
    """Write one CSV file with a header per value of ``key``, rows in ``order``.

    Output goes to ``<path>/<key>=<value>/`` and replaces what is there for
    the keys in ``df``; folders of other keys stay as they are.
    All rows of one key go to one task, so each folder holds exactly one file.
    """
    ordered = df.repartition(key).sortWithinPartitions(key, *order)
    (ordered.select(key, *columns).write.mode("overwrite").option("header", True)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).csv(path))
