"""CSV jobs: landed x,y and x,hi,low files in, one ordered annotated CSV per file out.

The landed files are text files (see ``read_text_lines``) or a table of their
lines (``csv_lines``).  Each job takes the lines or their path, the header
choice, the column names and the output path as arguments; the ``(spark, tables)`` forms below point them at a tables folder
and write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.band_job import band_extrema_parts
from ridgeline.operators.ordered import RunningSum, scan, split_by_size, union_parts
from ridgeline.operators.points import annotate_series
from ridgeline.plans import point_jobs
from ridgeline.plans.lineage import checkpoint, scratch_tables, work_dir
from ridgeline.sources.csv_records import axis_value, field, finite, read_records, write_records
from ridgeline.sources.csv_text import infer_schema, parse_series, read_series_csv, read_text_lines, write_series_csv
from ridgeline.sources.quotes import read_table
from ridgeline.sources.series import detection_points


def infer_csv_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Column names and inferred types of every landed CSV file."""
    return infer_schema(read_table(spark, tables, "csv_lines"))


def parse_series_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of landed band and point files, unreadable lines flagged 'bad'."""
    return parse_series(read_table(spark, tables, "csv_lines"))


def band_csv_job(spark: SparkSession, lines_path: str, output_path: str, header: bool | None = None,
                 columns: Sequence[str] = ("x", "hi", "low")) -> DataFrame:
    """``annotate_band_lines`` over a Parquet table of lines."""
    return annotate_band_lines(spark.read.parquet(lines_path), output_path, header, columns)


def annotate_band_lines(lines: DataFrame, output_path: str, header: bool | None = None,
                        columns: Sequence[str] = ("x", "hi", "low"), min_distance: float = 0.0) -> DataFrame:
    """Label confirmed band turns of every landed band file and write one CSV per file.

    ``columns`` names the axis, the band and, if it is to be kept, the text in
    the fourth field.  ``min_distance`` is the minimum swing.  Lines with equal x and equal values count as one point; an x with
    differing values is left out.  Returns one row per parsed line with its
    label; the written files hold the columns, ``extrema``, ordered by x.
    """
    (x, hi, low), kept = columns[:3], list(columns[3:])
    spark = lines.sparkSession
    parsed = parse_series(lines, header, x, *kept).where(F.col("file_name").contains("/band_"))
    parsed = parsed.select("file_name", "line_no", F.col("x").alias(x), F.col("hi").alias(hi),
                           F.col("low").alias(low), "status", *kept)
    with scratch_tables(spark):
        parsed = checkpoint(parsed)
        series = detection_points(parsed.where(F.col("status") == "ok"), ["file_name"], x, [hi, low])
        final = band_extrema_parts(split_by_size(checkpoint(series), ["file_name"], x), min_distance,
                                   x=x, hi=hi, low=low).extrema
        labelled = parsed.join(final.select("file_name", x, "extrema"), ["file_name", x], "left")
        result = checkpoint(labelled.select("file_name", F.col("line_no").cast("long"), x, hi, low, *kept, "extrema"),
                            keep=True)
    write_series_csv(result, output_path, "file_name", [F.col(x).asc_nulls_last(), "line_no"], [*columns, "extrema"])
    return result


def point_csv_job(spark: SparkSession, lines_path: str, output_path: str, header: bool | None = None,
                  columns: Sequence[str] = ("x", "y")) -> DataFrame:
    """``annotate_point_lines`` over a Parquet table of lines."""
    return annotate_point_lines(spark.read.parquet(lines_path), output_path, header, columns)


def annotate_point_lines(lines: DataFrame, output_path: str, header: bool | None = None,
                         columns: Sequence[str] = ("x", "y")) -> DataFrame:
    """Label peak and trough points of every landed point file and write one CSV per file."""
    x, y = columns
    spark = lines.sparkSession
    parsed = parse_series(lines, header, x).where(F.col("file_name").contains("/point_"))
    parsed = parsed.select("file_name", "line_no", F.col("x").alias(x), F.col("y").alias(y), "status")
    with scratch_tables(spark):
        parsed = checkpoint(parsed)
        series = checkpoint(detection_points(parsed.where(F.col("status") == "ok"), ["file_name"], x, [y]))
        labels = union_parts([annotate_series(df, layout, x, y).select("file_name", x, "extrema", "extrema_index")
                              for df, layout in split_by_size(series, ["file_name"], x)])
        labelled = parsed.join(labels, ["file_name", x], "left")
        result = checkpoint(labelled.select("file_name", F.col("line_no").cast("long"), x, y, "extrema",
                                            F.col("extrema_index").cast("long")), keep=True)
    write_series_csv(result, output_path, "file_name", [F.col(x).asc_nulls_last(), "line_no"],
                     [x, y, "extrema", "extrema_index"])
    return result


def band_extrema_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """The band CSV job over a tables folder's landed lines."""
    return band_csv_job(spark, f"{tables.rstrip('/')}/csv_lines.parquet", work_dir(spark, "band-csv"))


def point_extrema_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """The point CSV job over a tables folder's landed lines."""
    return point_csv_job(spark, f"{tables.rstrip('/')}/csv_lines.parquet", work_dir(spark, "point-csv"))


def annotate_csv_files(spark: SparkSession, input_path: str, output_path: str, name: Column | None = None,
                       header: bool | None = None, min_distance: float = 0.0) -> None:
    """Label all band and point files below a folder, plain or gzip, and write one annotated CSV for each.

    Bands go to ``<output_path>/bands``, with their fourth field as ``extra``,
    and points to ``<output_path>/points``.  Outputs of other files stay.
    """
    with scratch_tables(spark):
        lines = checkpoint(read_text_lines(spark, input_path, name))
        annotate_band_lines(lines, f"{output_path}/bands", header, ("x", "hi", "low", "extra"), min_distance)
        annotate_point_lines(lines, f"{output_path}/points", header)


def read_annotated_files(spark: SparkSession, output_path: str) -> DataFrame:
    """What ``annotate_csv_files`` wrote, one row per data line, numbered from 1 in each file."""
    bands = read_series_csv(spark, f"{output_path}/bands", schema="x double, hi double, low double, extra string, "
                            "extrema string, file_name string")
    points = read_series_csv(spark, f"{output_path}/points", schema="x double, y double, extrema string, "
                             "extrema_index long, file_name string")
    both = _numbered(bands, "file_name").unionByName(_numbered(points, "file_name"), allowMissingColumns=True)
    return both.select("file_name", "line_no", "x", "hi", "low", "extra", "y", "extrema", "extrema_index")


def annotate_named_files(spark: SparkSession, input_path: str, output_path: str, x: str, hi: str, low: str,
                         name: Column | None = None, min_distance: float = 0.0) -> None:
    """Label the confirmed band turns of all CSV files below a folder, and write one annotated CSV for each.

    ``x``, ``hi`` and ``low`` are header names; each file may hold them anywhere among other columns.  x is a
    number, a date or a timestamp.  An output file has its input's columns in their order, then ``extrema``, and
    all records by ascending x.  Records whose x, hi or low can't be read, or whose hi is below its low, are kept
    without a label.  Records that agree in x, hi and low count as one point; an x with differing values is left
    out.  See ``read_records`` for ``name`` and for odd records, ``write_records`` for the layout of the output.
    """
    with scratch_tables(spark):
        records = checkpoint(read_records(spark, input_path, name).select(
            "*", axis_value(field(x)).alias("x"), finite(field(hi)).alias("hi"), finite(field(low)).alias("low")))
        series = checkpoint(detection_points(records.where("hi >= low"), ["file_name"], "x", ["hi", "low"]))
        final = band_extrema_parts(split_by_size(series, ["file_name"], "x"), min_distance).extrema
        # A label belongs to the records that formed the point, not to unusable ones at the same x.
        labelled = records.join(final.select("file_name", "x", "hi", "low", "extrema"), ["file_name", "x", "hi", "low"], "left")
        write_records(labelled.select(
            "file_name", "x", "position", F.array_append("header", F.lit("extrema")).alias("header"),
            F.concat("fields", F.array("extrema")).alias("fields")), output_path, [F.col("x"), F.col("position")])


def _numbered(files: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """Number the lines of CSV files just read, one file per ``key``, from 1; only of ``keys`` if given."""
    rows = files.select("*", F.col("_metadata.file_block_start").cast("double").alias("_blk"),
                        F.monotonically_increasing_id().alias("_pos"))
    rows = rows if keys is None else rows.join(keys, key, "left_semi")
    rows = union_parts([scan(df, layout, ["_blk", "_pos"], [RunningSum("line_no", F.lit(1))])
                        for df, layout in split_by_size(rows, [key], "_blk")])
    return rows.withColumn("line_no", F.col("line_no").cast("long"))


def write_annotated_series(annotated: DataFrame, output_path: str) -> DataFrame:
    """Write each series as one x-ordered CSV and read the files back with line numbers.

    Rows are ordered by x (nulls last), ties by point_id.  Reading back keeps
    file order: rows are ordered by their split's offset in the file and their
    position within the split, and numbered with a running count.
    """
    write_series_csv(annotated, output_path, "series_id", [F.col("x").asc_nulls_last(), "point_id"],
                     ["x", "y", "extrema", "extrema_index"])
    back = read_series_csv(annotated.sparkSession, output_path, header=True,
                           schema="x double, y double, extrema string, extrema_index long, series_id string")
    numbered = _numbered(back, "series_id", annotated.select("series_id").distinct())
    return numbered.select("series_id", "line_no", "x", "y", "extrema", "extrema_index")


def write_series_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Annotated point series written one CSV per series, read back with line numbers."""
    annotated = point_jobs.annotate_series_points(spark, tables)
    return write_annotated_series(annotated, work_dir(spark, "series-csv"))


def read_series_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Annotated point files written by the point CSV job, read back with a header and inferred types."""
    output = work_dir(spark, "point-csv")
    point_csv_job(spark, f"{tables.rstrip('/')}/csv_lines.parquet", output)
    return read_series_csv(spark, output, header=True)
