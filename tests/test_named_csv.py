"""The band job on CSV files whose columns are found by name, against the same series as tables."""

import csv
import glob
import gzip

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.band_job import annotate_band
from ridgeline.operators.ordered import SeriesLayout
from ridgeline.plans.csv_jobs import annotate_named_files
from ridgeline.sources.csv_records import read_records

BANDS = [(5, 4), (7, 6), (3, 2), (9, 8), (4, 3), (8, 7), (2, 1), (6, 5), (1, 0.5), (9, 8), (3, 2)]


def moments(kind):
    return {"date": [f"2026-03-{k + 1:02d}" for k in range(len(BANDS))],
            "timestamp": [f"2026-03-02T10:{k:02d}:00.000001Z" for k in range(len(BANDS))],
            "number": [str(k * 1.5) for k in range(len(BANDS))]}[kind]


@pytest.fixture(scope="module")
def expected(spark):
    """Labels of the bands on a plain numeric axis."""
    rows = [(float(k), float(hi), float(low)) for k, (hi, low) in enumerate(BANDS)]
    found = annotate_band(spark.createDataFrame(rows, "x double, hi double, low double"), SeriesLayout(), "x", "hi", "low")
    labels = [r.extrema for r in found.orderBy("x").collect()]
    assert {"maxima", "minima"} <= set(labels)
    return labels


@pytest.mark.parametrize("kind, cast", [("date", "date"), ("timestamp", "timestamp"), ("timestamp", "timestamp_ntz")])
def test_time_axes_give_the_labels_of_numbers(spark, expected, kind, cast):
    rows = [(t.rstrip("Z"), float(hi), float(low)) for t, (hi, low) in zip(moments(kind), BANDS)]
    table = spark.createDataFrame(rows, "t string, hi double, low double").withColumn("t", F.col("t").cast(cast))
    assert [r.extrema for r in annotate_band(table, SeriesLayout(), "t").orderBy("t").collect()] == expected


def test_columns_are_found_by_name_and_all_records_kept(spark, expected, tmp_path):
    note = 'said "no",\n then  left '
    files = {"a": ("number", ["t", "ask", "bid", "note"]), "b": ("date", ["note", "bid", "id", "ask", "t"]),
             "c": ("timestamp", ["bid", "ask", "t"])}
    (tmp_path / "in").mkdir()
    for name, (kind, header) in files.items():
        rows = [{"t": t, "ask": hi, "bid": low, "note": note, "id": k} for k, (t, (hi, low)) in enumerate(zip(moments(kind), BANDS))]
        # Made-up damage: unreadable values, a band upside down, and a copy.
        rows = [{"t": rows[3]["t"], "ask": "n/a", "bid": 1}, rows[5], {"t": "?", "ask": 1, "bid": 1}, *rows[::-1],
                {"t": rows[4]["t"], "ask": 1, "bid": 2}]
        opened = gzip.open(tmp_path / "in" / f"{name}.csv.gz", "wt", newline="") if name == "b" else open(tmp_path / "in" / f"{name}.csv", "w", newline="")
        with opened as file:
            writer = csv.DictWriter(file, header, extrasaction="ignore", lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)
    base = F.regexp_extract("path", r"([^/.]*)\.csv", 1)
    # An earlier output of one of the files is replaced.
    (tmp_path / "out" / "file_name=a").mkdir(parents=True)
    (tmp_path / "out" / "file_name=a" / "part-old.txt").write_text("old")
    annotate_named_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), "t", "ask", "bid", base)
    for name, (kind, header) in files.items():
        (written,) = glob.glob(f"{tmp_path}/out/file_name={name}/*.txt")
        with open(written, newline="") as file:
            back = list(csv.DictReader(file))
        assert list(back[0]) == [*header, "extrema"]
        assert len(back) == len(BANDS) + 4
        assert back[-1]["t"] == "?"
        usable = {r["t"]: r["extrema"] for r in back if r["ask"] != "n/a" and r["t"] != "?" and float(r["ask"]) >= float(r["bid"])}
        assert [usable[t] or None for t in moments(kind)] == expected
        assert not any(r["extrema"] for r in back if r["ask"] == "n/a" or r["t"] == "?")
        assert [r["t"] for r in back if r["t"] != "?"] == sorted([r["t"] for r in back if r["t"] != "?"], key=moments(kind).index)
        if "note" in header:
            assert {r["note"] for r in back} == {note, ""}


def test_odd_records_keep_their_fields(spark, tmp_path):
    text = '﻿a, b\r\n1\n\n1,2,3,"x,y"\n"quoted ""q""",\n'
    (tmp_path / "odd.csv").write_text(text, encoding="utf-8", newline="")
    rows = read_records(spark, str(tmp_path)).orderBy("position").collect()
    assert {tuple(r.header) for r in rows} == {("a", "b")}
    assert [r.fields for r in rows] == [["1", None], ["1", "2,3,x,y"], ['quoted "q"', None]]
