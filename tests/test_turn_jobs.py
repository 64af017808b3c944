"""Jobs over labelled turns against plain Python versions, on the smallest tables and on hand-made rows."""

import datetime
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.ordered import assign_buckets, split_by_size, union_parts
from ridgeline.operators.points import annotate_series
from ridgeline.plans import demand_jobs, point_jobs, quote_jobs, swing_jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def labelled(spark, tables):
    """Every band series row with its label, per instrument in time order."""
    _, parts = quote_jobs.labelled_parts(spark, tables)
    by = defaultdict(list)
    for row in sorted((r for df, _ in parts for r in df.collect()), key=lambda r: (r["instrument"], r["x"])):
        by[row["instrument"]].append(row)
    return by


def test_converged_swings_exceed_the_minimum(spark, tables):
    rows = quote_jobs.annotate_band_converged(spark, tables).collect()
    swing = {r["instrument"]: r["min_swing"] or 0.0
             for r in spark.read.parquet(f"{tables}/instruments.parquet").collect()}
    turns = defaultdict(list)
    for row in rows:
        if row["extrema"]:
            turns[row["instrument"]].append(row)
    assert len(rows) == spark.read.parquet(f"{tables}/quote_ticks.parquet").select("tick_id").distinct().count()
    checked = 0
    for instrument, own in turns.items():
        own.sort(key=lambda r: r["ts"])
        for a, b in zip(own, own[1:]) if len(own) >= 4 else ():
            peak, trough = (a, b) if a["extrema"] == "maxima" else (b, a)
            assert a["extrema"] != b["extrema"]
            assert peak["bid"] - trough["ask"] > swing[instrument] - 1e-9
            checked += 1
    assert checked


def test_clearances_match_a_walk_over_the_rows(spark, tables, labelled):
    expected = {}
    for instrument, rows in labelled.items():
        for k, turn in enumerate(rows):
            if not turn["extrema"]:
                continue
            found = (None, None)
            for n, row in enumerate(rows[k + 1 :], 1):
                peak = turn["extrema"] == "maxima"
                if row["hi"] < turn["low"] if peak else row["low"] > turn["hi"]:
                    found = (n, turn["low"] - row["low"] if peak else row["hi"] - turn["hi"])
                    break
                if row["extrema"]:
                    break
            expected[instrument, turn["ts"]] = found
    rows = swing_jobs.turn_clearance_delays(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {(r["instrument"], r["ts"]): (r["n_quotes"], r["cost"]) for r in rows} == expected
    assert all(r["seconds"] > 0 for r in rows if r["n_quotes"])


def test_hours_of_legs(spark, tables, labelled):
    hour = datetime.timedelta(hours=1)
    classes = {r["instrument"]: r["asset_class"] for r in spark.read.parquet(f"{tables}/instruments.parquet").collect()}
    expected = Counter()
    for instrument, rows in labelled.items():
        turns = [r for r in rows if r["extrema"]]
        for a, b in zip(turns, turns[1:]):
            at = a["ts"].replace(minute=0, second=0, microsecond=0)
            at = at if at == a["ts"] else at + hour
            move = b["price"] - a["price"]
            while at < b["ts"]:
                expected[classes[instrument], at, (move > 0) - (move < 0)] += 1
                at += hour
    got = Counter()
    for r in swing_jobs.hourly_leg_breadth(spark, tables).collect():
        for sort, n in ((1, r["n_rising"]), (-1, r["n_falling"]), (0, r["n_flat"])):
            got[r["asset_class"], r["hour_start"], sort] += n
    assert +got == +expected


@pytest.mark.parametrize("split", [False, True])
def test_thinned_series_by_hand(spark, split):
    # A rise with a bend, a flat top of three points, and a fall.
    ys = [0.0, 3.0, 4.0, 4.0, 4.0, 1.0, 0.0]
    df = spark.createDataFrame([("a", float(i), y) for i, y in enumerate(ys)] + [("b", 1.0, 5.0)],
                               "series_id string, x double, y double")
    parts = [assign_buckets(df, ["series_id"], "x", 3)] if split else split_by_size(df, ["series_id"], "x")
    out = union_parts([point_jobs.thin_series(annotate_series(d, layout), layout) for d, layout in parts])
    assert sorted(tuple(r) for r in out.collect()) == [
        ("a", 0.0, 0.0, None, 1, 1.0), ("a", 2.0, 4.0, "maxima", 1, 0.0), ("a", 4.0, 4.0, "maxima", 1, 1.0),
        ("a", 6.0, 0.0, None, 0, 0.0), ("b", 1.0, 5.0, None, 0, 0.0)]


def test_thinned_series_account_for_every_point(spark, tables):
    thinned = point_jobs.compress_series_to_turns(spark, tables).agg(
        F.count("*").alias("kept"), F.sum("n_dropped").alias("dropped")).first()
    ok = point_jobs.validate_series_points(spark, tables).where("status = 'ok'").count()
    assert thinned["kept"] + thinned["dropped"] == ok


def test_brand_demand(spark, tmp_path):
    day = datetime.date
    lines = [(1, 2.0, day(2024, 3, 9)), (1, 3.0, day(2024, 3, 9)), (2, 9.0, day(2024, 3, 10)), (1, 1.0, day(2024, 3, 12)),
             (3, 7.0, day(2024, 3, 10)), (4, 7.0, day(2024, 3, 10)), (1, None, day(2024, 3, 10)),
             (1, float("nan"), day(2024, 3, 10)), (None, 1.0, day(2024, 3, 10)), (1, 1.0, None)]
    spark.createDataFrame(lines, "l_partkey long, l_quantity double, l_shipdate date").write.parquet(f"{tmp_path}/lineitem.parquet")
    spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "p_partkey long, p_brand string").write.parquet(f"{tmp_path}/part.parquet")
    assert sorted(tuple(r) for r in demand_jobs.brand_demand_turns(spark, str(tmp_path)).collect()) == [
        ("A", day(2024, 3, 9), 5.0, None, None), ("A", day(2024, 3, 10), 9.0, "maxima", 0), ("A", day(2024, 3, 12), 1.0, None, None)]
