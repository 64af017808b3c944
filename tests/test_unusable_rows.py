"""Rows with missing or unusable values, with expected results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridgeline.functions.columns import epoch_seconds_of
from ridgeline.operators.band_job import annotate_band
from ridgeline.operators.ordered import SeriesLayout
from ridgeline.operators.points import annotate_series
from ridgeline.operators.pruning import prune_extrema
from ridgeline.plans import event_jobs
from ridgeline.sources.csv_text import infer_schema

NAN = float("nan")


def _labels(spark, ys):
    rows = spark.createDataFrame([(float(x), y) for x, y in enumerate(ys)], "x double, y double")
    return [r.extrema for r in annotate_series(rows, SeriesLayout(()), "x", "y").orderBy("x").collect()]


def test_points_without_a_value_are_skipped(spark):
    assert _labels(spark, [5.0, 4.0, NAN, 3.0, 2.0]) == [None] * 5
    assert _labels(spark, [5.0, 9.0, None, 3.0, 2.0]) == [None, "maxima", None, None, None]


def test_points_on_a_time_axis(spark):
    days = [(dt.date(2026, 3, d), dt.datetime(2026, 3, d), y) for d, y in ((1, 1.0), (2, 5.0), (3, 2.0))]
    rows = spark.createDataFrame(days, "day date, ts timestamp, y double")
    for axis in ("day", "ts"):
        found = annotate_series(rows, SeriesLayout(()), axis, "y").orderBy(axis).collect()
        assert [r.extrema for r in found] == [None, "maxima", None]


def test_band_rows_without_a_price_change_nothing(spark):
    prices = [1, 9, 2, 8, 1, 9, 3, 7, 2, 9, 1, 5]
    rows = [(float(x), p + 0.5, p - 0.5) for x, p in enumerate(prices)]
    clean = spark.createDataFrame(rows, "x double, hi double, low double")
    dirty = clean.union(spark.createDataFrame([(2.5, NAN, 1.0), (6.5, 4.0, None)], clean.schema))

    def labels(df):
        found = annotate_band(df, SeriesLayout(()), "x", "hi", "low").collect()
        return {r.x: r.extrema for r in found}

    expected = labels(clean)
    assert any(expected.values())
    assert labels(dirty) == expected | {2.5: None, 6.5: None}


def test_an_explicit_round_limit_raises(spark):
    rows = [(float(x), p + 0.5, p - 0.5, "maxima" if x % 2 else "minima") for x, p in enumerate([1, 9, 2, 8, 1, 9])]
    candidates = spark.createDataFrame(rows, "x double, hi double, low double, extrema string")
    with pytest.raises(RuntimeError, match="0 rounds"):
        prune_extrema(candidates, SeriesLayout(()), max_rounds=0)


def test_events_without_a_value_take_no_label(spark, scratch):
    # Made-up events: the null and NaN rows share the peak's event id or place.
    rows = [(1, 1, 0.0), (2, 1, 100.0), (2, 1, None), (3, 1, 50.0), (4, 1, NAN), (5, 1, 25.0)]
    start = F.timestamp_seconds(F.col("event_id"))
    events = spark.createDataFrame(rows, "event_id long, user_id long, value double").withColumn("ts", start)
    events.write.parquet(f"{scratch}/events.parquet")
    steps = event_jobs.event_step_turns(spark, scratch).collect()
    assert sorted((r.event_id, str(r.y), r.extrema) for r in steps if r.event_id in (2, 4)) == [
        (2, "4.0", "maxima"), (2, "None", None), (4, "nan", None)]
    turns = event_jobs.user_value_turns(spark, scratch).collect()
    assert sorted((r.value is None, r.extrema) for r in turns if r.event_id == 2) == [(False, "maxima"), (True, None)]


def test_a_file_with_only_a_header_has_columns(spark):
    lines = spark.createDataFrame([("a.csv", 1, "x,y")], "file_name string, line_no long, line string")
    found = infer_schema(lines).orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in found] == [("x", "string"), ("y", "string")]


def test_wall_time_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("""SELECT explode(array(timestamp_ntz'2026-03-08 02:30:00.25',
                                                  timestamp_ntz'2026-03-08 03:30:00.25')) AS ts""")
        first, second = sorted(r[0] for r in times.select(epoch_seconds_of(times, "ts")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (first, second - first) == (1772937000.25, 3600.0)
