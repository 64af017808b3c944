"""CSV line parsing, type inference and per-series CSV writing."""

import gzip
import os

from pyspark.sql import functions as F

from ridgeline.plans.csv_jobs import write_annotated_series
from ridgeline.sources.csv_text import infer_schema, parse_series, read_series_csv

# Made-up landed files for the test: byte-order mark, carriage returns, comment
# and blank lines, quoted and padded values, bad values, an extra field,
# repeated lines and a file without a header.
LINES = {
    "in/a/band_1.csv": ["﻿x,hi,low\r", "# exported by a desk\r", "1, 2.5 ,\"2.0\"\r", "", "2,3,2",
                        "2,3,2", "3,n/a,1", "4,5,4,100", "5,6,5,1,9", "6,1e999,1"],
    "in/a/point_1.csv": ["0.5,1", "0.25,-0.5", "x,y", "1.2.3,4", "-,1", "NaN,2", "3000000000,7"],
    "in/b/point_2.csv": ["x,y", "1,", "2,abc"],
}


def _lines(spark):
    rows = [(f, i, line) for f, lines in LINES.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_parse_statuses(spark):
    got = {(r["file_name"], r["line_no"]): r for r in parse_series(_lines(spark)).collect()}
    band = "in/a/band_1.csv"
    assert (band, 1) not in got and (band, 2) not in got  # header, comment
    assert got[(band, 3)]["status"] == "ok" and got[(band, 3)]["hi"] == 2.5 and got[(band, 3)]["low"] == 2.0
    assert got[(band, 5)]["status"] == "ok" and got[(band, 6)]["status"] == "ok"
    assert got[(band, 7)]["status"] == "bad" and got[(band, 7)]["x"] is None
    assert got[(band, 8)]["status"] == "ok"      # optional fourth field
    assert got[(band, 9)]["status"] == "bad"     # extra field
    assert got[(band, 10)]["status"] == "bad"    # not finite
    point = "in/a/point_1.csv"
    assert got[(point, 1)]["status"] == "ok" and got[(point, 1)]["y"] == 1.0 and got[(point, 1)]["hi"] is None
    assert got[(point, 3)]["status"] == "bad"    # a header that is not the first line
    assert [got[(point, i)]["status"] for i in (4, 5, 6)] == ["bad", "bad", "bad"]
    assert got[(point, 7)]["status"] == "ok"


def test_inferred_types(spark):
    got = {(r["file_name"], r["position"]): (r["column_name"], r["data_type"])
           for r in infer_schema(_lines(spark)).collect()}
    assert got[("in/a/band_1.csv", 0)] == ("x", "int")
    assert got[("in/a/band_1.csv", 1)] == ("hi", "string")    # n/a votes string
    assert got[("in/a/band_1.csv", 2)] == ("low", "double")
    assert len([k for k in got if k[0] == "in/a/band_1.csv"]) == 3
    assert got[("in/a/point_1.csv", 0)] == ("_c0", "string")  # no header; 1.2.3 and - vote string
    assert got[("in/a/point_1.csv", 1)] == ("_c1", "string")  # the stray header line votes
    assert got[("in/b/point_2.csv", 1)] == ("y", "string")


def test_write_series_round_trip(spark, scratch):
    rows = [(1, "s1", 2.0, 1.0, None, None), (2, "s1", 1.0, 3.0, "maxima", 0), (3, "s1", None, 2.0, None, None),
            (4, "s1", 1.0, 2.5, None, None), (5, "s2", 0.1, -1.0, "minima", 4)]
    df = spark.createDataFrame(rows, "point_id long, series_id string, x double, y double, extrema string, extrema_index long")
    back = write_annotated_series(df, scratch + "/out")
    got = sorted((r["series_id"], r["line_no"], r["x"], r["y"], r["extrema"]) for r in back.collect())
    assert got == [("s1", 1, 1.0, 3.0, "maxima"), ("s1", 2, 1.0, 2.5, None), ("s1", 3, 2.0, 1.0, None),
                   ("s1", 4, None, 2.0, None), ("s2", 1, 0.1, -1.0, "minima")]
    again = write_annotated_series(df.where(F.col("series_id") == "s2"), scratch + "/out")
    assert again.count() == 1


def _land(spark, scratch, files):
    """Write made-up landed files as a lines table and return its path."""
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, start=1)]
    path = scratch + "/lines"
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(path)
    return path


def test_band_csv_job_labels_and_files(spark, scratch):
    import glob

    import band_model as model
    from ridgeline.plans.csv_jobs import band_csv_job

    # made-up band files: a wavy series with a repeated line, a conflicting x and a bad line
    values = [(10, 8), (12, 10), (15, 13), (11, 9), (7, 5), (9, 7), (14, 12), (16, 14), (13, 11), (8, 6), (10, 8)]
    lines = ["x,hi,low"] + [f"{i},{h},{lo}" for i, (h, lo) in enumerate(values)] + ["3,11,9", "5,99,1", "5,9,7", "x,y"]
    files = {"in/band_a.csv": lines, "in/band_b.csv": [f"{i},{h},{lo}" for i, (h, lo) in enumerate(reversed(values))]}
    out = scratch + "/out"
    result = band_csv_job(spark, _land(spark, scratch, files), out)
    for name in files:
        series = {}
        for r in result.where(F.col("file_name") == name).collect():
            if r["x"] is not None:
                series.setdefault(r["x"], set()).add((r["hi"], r["low"]))
        points = [{"x": x, "hi": v[0], "low": v[1]} for x, s in series.items() if len(s) == 1 for v in s]
        expected, _ = model.band_labels(points)
        got = {r["x"]: r["extrema"] for r in result.where(F.col("file_name") == name).collect()
               if r["x"] is not None and len(series[r["x"]]) == 1}
        assert got == {p["x"]: expected.get(p["x"]) for p in points}
        bad = result.where((F.col("file_name") == name) & F.col("x").isNull()).count()
        assert bad == (1 if name == "in/band_a.csv" else 0)
        written = glob.glob(f"{out}/file_name={name.replace('/', '%2F')}/*.csv")
        assert len(written) == 1
        with open(written[0]) as fh:
            text = fh.read().splitlines()
        assert text[0] == "x,hi,low,extrema"
        xs = [float(t.split(",")[0]) for t in text[1:] if t.split(",")[0]]
        assert xs == sorted(xs)
    again = band_csv_job(spark, _land(spark, scratch + "/2", files), out)
    assert again.count() == result.count()


def test_point_csv_job_matches_point_pipeline(spark, scratch):
    from ridgeline.operators import points
    from ridgeline.operators.ordered import SeriesLayout
    from ridgeline.plans.csv_jobs import point_csv_job

    # made-up point file, unsorted, with a plateau and a repeated line
    ys = [0, 1, 2, 2, 2, 1, 0, 0, 1, 3, 2]
    lines = [f"{x * 0.5},{y}" for x, y in reversed(list(enumerate(ys)))] + ["1.5,2"]
    result = point_csv_job(spark, _land(spark, scratch, {"in/point_a.csv": lines}), scratch + "/out")
    df = spark.createDataFrame([("a", x * 0.5, float(y)) for x, y in enumerate(ys)], "k string, x double, y double")
    expected = {r["x"]: (r["extrema"], r["extrema_index"]) for r in points.annotate_series(df, SeriesLayout(("k",))).collect()}
    got = {r["x"]: (r["extrema"], r["extrema_index"]) for r in result.collect()}
    assert got == expected
    assert result.count() == len(lines)


def test_folder_of_plain_and_gzip_files(spark, tmp_path):
    import gzip

    from ridgeline.plans.csv_jobs import annotate_csv_files, read_annotated_files

    # made-up files: a band with a fourth field and a bad line, the same band without a header, and points
    band = ["4,11,9,d", "0,10,8,a", "1,15,13,", "2,7,5,c", "x,1", "3,16,14", "5,3,2", "6,20,19"]
    for day in "ab":
        (tmp_path / day).mkdir()
    (tmp_path / "a" / "band_1.csv").write_text("\n".join(["x,hi,low,volume", *band]) + "\n")
    with gzip.open(tmp_path / "a" / "band_2.csv.gz", "wt") as file:
        file.write("\r\n".join(band))
    (tmp_path / "b" / "point_1.csv").write_text("x,y\n1,0\n0,5\n2,3\n")
    (tmp_path / "b" / "band_3.csv").write_text("1,2,1\n")
    out = str(tmp_path / "out")
    for day in "aabb":
        annotate_csv_files(spark, str(tmp_path / day), out, F.regexp_extract("path", "(/[^/]*)$", 1))
    got = {}
    for r in read_annotated_files(spark, out).orderBy("file_name", "line_no").collect():
        got.setdefault(r["file_name"], []).append(tuple(r)[1:])
    assert set(got) == {"/band_1.csv", "/band_2.csv.gz", "/band_3.csv", "/point_1.csv"}
    assert got["/band_1.csv"] == got["/band_2.csv.gz"]
    assert [(r[0], r[1], r[4]) for r in got["/band_1.csv"]] == [
        (1, 0.0, "a"), (2, 1.0, None), (3, 2.0, "c"), (4, 3.0, None), (5, 4.0, "d"), (6, 5.0, None), (7, 6.0, None), (8, None, None)]
    assert {r[6] for r in got["/band_1.csv"]} > {"maxima", "minima"}
    assert [(r[1], r[5], r[6], r[7]) for r in got["/point_1.csv"]] == [
        (0.0, 5.0, None, None), (1.0, 0.0, "minima", 0), (2.0, 3.0, None, None)]


def test_series_files_are_read_with_inferred_or_given_types(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.mkdir(folder)
    with gzip.open(f"{folder}/a.csv.gz", "wt") as file:
        file.write("x,hi,note\n1,2.5,a\n2,,7\n")
    table = read_series_csv(spark, folder)
    assert table.dtypes == [("x", "int"), ("hi", "double"), ("note", "string")]
    assert [tuple(r) for r in table.orderBy("x").collect()] == [(1, 2.5, "a"), (2, None, "7")]
    bare = read_series_csv(spark, folder, header=False)
    assert bare.columns == ["_c0", "_c1", "_c2"] and bare.count() == 3
    assert dict(read_series_csv(spark, folder, schema="x double, hi double, note string").dtypes)["x"] == "double"
