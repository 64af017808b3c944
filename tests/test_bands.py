"""Band operators: hand-traced cases, and the whole job against the list model."""

import os
import random

import pytest
from pyspark.sql import functions as F

import band_model as model
from ridgeline.operators import bands, pruning
from ridgeline.operators.band_job import band_extrema
from ridgeline.operators.ordered import SeriesLayout, assign_buckets, split_by_size, union_parts
from ridgeline.plans import quote_jobs

WHOLE = SeriesLayout(("k",))


def _frame(spark, rows, labelled=True):
    """rows: (hi, low, label) at x = 1, 2, ...; or (x, hi, low, label)."""
    out = []
    for i, r in enumerate(rows, start=1):
        if len(r) == 4:
            out.append(("a", float(r[0]), float(r[1]), float(r[2]), r[3]))
        elif labelled:
            out.append(("a", float(i), float(r[0]), float(r[1]), r[2]))
        else:
            out.append(("a", float(i), float(r[0]), float(r[1]), None))
    return spark.createDataFrame(out, "k string, x double, hi double, low double, extrema string")


def _layouts(df):
    """The whole layout and a split layout with one row per bucket."""
    split, layout = assign_buckets(df, ["k"], "x", 1)
    return [(df, WHOLE), (split, layout)]


def _xs(df, label_col="extrema"):
    return sorted((r["x"], r[label_col]) for r in df.collect())


def _bag(df):
    return sorted(r["x"] for r in df.collect())


V, P = "minima", "maxima"


def test_two_labels_at_one_x(spark):
    df = _frame(spark, [(10, 0), (8, 2), (10, 0)], labelled=False).drop("extrema")
    for d, layout in _layouts(df):
        first = bands.first_order_candidates(bands.band_slope(d, layout), layout)
        assert _xs(first) == [(2.0, P), (2.0, V)]


def test_mixed_run_collapses_to_nothing(spark):
    df = _frame(spark, [(1, 3, 1, V), (2, 8, 2, P), (2, 8, 2, V), (3, 12, 10, P)])
    for d, layout in _layouts(df):
        assert _xs(bands.collapse_runs(d, layout)) == [(1.0, V), (3.0, P)]


def test_earlier_equal_peak_wins(spark):
    df = _frame(spark, [(60, 50, P), (55, 45, V), (60, 50, P)])
    for d, layout in _layouts(df):
        assert _bag(pruning.prune_forward(d, layout).withColumnRenamed("extrema_pass1", "e")) == [1.0]
        assert _bag(pruning.prune_backward(d, layout).withColumnRenamed("extrema_pass2", "e")) == []
        assert _bag(pruning.prune_once(d, layout)) == [1.0]


H4 = [(5, 3, V), (6, 4, P), (2, 0, V), (10, 8, P), (2, 0, V), (10, 8, P)]
H5 = [(0, -10, V), (110, 100, P), (0, -10, V), (60, 50, P), (54, 44, V), (58, 48, P), (52, 42, V),
      (110, 100, P), (0, -10, V), (110, 100, P)]
H6 = [(1, 0, V), (10, 9, P), (2, 1, V)]
H7 = [(0, 0, V), (100, 100, P), (0, 0, V), (50, 50, P), (45, 45, V), (100, 100, P), (0, 0, V), (100, 100, P)]


def test_duplicate_at_the_edge(spark):
    df = _frame(spark, H4)
    for d, layout in _layouts(df):
        assert _bag(pruning.prune_forward(d, layout)) == [2.0, 3.0, 4.0]
        assert _bag(pruning.prune_backward(d, layout)) == [3.0, 4.0, 5.0, 6.0]
        assert _bag(pruning.prune_once(d, layout)) == [2.0, 3.0, 3.0, 4.0, 5.0, 6.0]
        res = pruning.prune_extrema(d, layout)
        assert _bag(res.extrema) == [2.0, 3.0, 4.0, 5.0, 6.0]


@pytest.mark.parametrize("converge,expected", [(False, [1, 2, 3, 4, 7, 8, 9, 10]), (True, [1, 2, 3, 8, 9, 10])])
def test_early_stop_and_fixed_point(spark, converge, expected):
    df = _frame(spark, H5)
    for d, layout in _layouts(df):
        assert _bag(pruning.prune_extrema(d, layout, converge=converge).extrema) == [float(v) for v in expected]


def test_short_series_vanishes(spark):
    df = _frame(spark, H6)
    for d, layout in _layouts(df):
        assert _bag(pruning.prune_once(d, layout)) == [1.0, 3.0]
        res = pruning.prune_extrema(d, layout)
        assert _bag(res.extrema) == []
        assert res.rounds.count() == 2
        assert _bag(pruning.prune_extrema(d, layout, converge=True).extrema) == [1.0, 2.0, 3.0]


@pytest.mark.parametrize("dist,expected", [(4.0, [1, 2, 3, 4, 5, 6, 7, 8]), (5.0, [1, 2, 3, 6, 7, 8])])
def test_distance_is_strict(spark, dist, expected):
    df = _frame(spark, H7)
    for d, layout in _layouts(df):
        assert _bag(pruning.prune_extrema(d, layout, distance=dist).extrema) == [float(v) for v in expected]


def test_ties_at_the_ends(spark):
    df = _frame(spark, [(5, 5, P), (5, 5, P)])
    for d, layout in _layouts(df):
        assert _xs(bands.collapse_runs(d, layout)) == [(1.0, P)]
        assert _xs(bands.first_extremum(d, layout)) == [(1.0, P)]
        assert _xs(bands.last_extremum(d, layout)) == [(2.0, None)]


def test_ends_of_many_series_without_a_window(spark):
    """Series of zero to six candidates, one of them without a key, against sorted lists."""
    pick, rows = random.Random(11), []
    for key in [None, *"abcdefghijklmnopqrst"]:
        for x in range(pick.randint(0, 6) if key else 3):
            low = float(pick.randint(0, 2))
            rows.append((key, float(x), low + pick.randint(0, 1), low, pick.choice([P, V])))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "k string, x double, hi double, low double, extrema string").repartition(3)

    expected = {"first": [], "last": []}
    for key in {row[0] for row in rows}:
        own = sorted(row[1:] for row in rows if row[0] == key)
        for name, (end, beside), tie in (("first", own[:2], True), ("last", own[:-3:-1], False)) if len(own) > 1 else ():
            (x, hi, low, label), (_, next_hi, next_low, next_label) = end, beside
            better = low > next_low if label == P else hi < next_hi
            equal = low == next_low if label == P else hi == next_hi
            expected[name].append((str(key), x, hi, low, label if label != next_label or better or equal and tie else None))
    for name, operator in (("first", bands.first_extremum), ("last", bands.last_extremum)):
        found = operator(df, WHOLE)
        assert sorted((str(r.k), *r[1:]) for r in found.collect()) == sorted(expected[name])
        assert "Window" not in found._jdf.queryExecution().toString()


def test_peaks_among_peaks(spark):
    raw = [0, 5, 2, 9, 1, 6, 3, 4]
    df = _frame(spark, [(v, v) for v in raw], labelled=False).drop("extrema")
    for d, layout in _layouts(df):
        slopes = bands.band_slope(d, layout)
        assert _bag(bands.peak_candidates(slopes, layout)) == [2.0, 4.0, 6.0]
        assert _bag(bands.trough_candidates(slopes, layout)) == [3.0, 5.0, 7.0]
        first = bands.first_order_candidates(slopes, layout)
        assert _xs(bands.second_order_candidates(first, layout)) == [(4.0, P), (5.0, V)]


def test_model_agrees_with_hand_cases():
    rows = [{"x": float(i), "hi": float(h), "low": float(lo), "extrema": e} for i, (h, lo, e) in enumerate(H5, 1)]
    final, _ = model.prune_loop(rows)
    assert [r["x"] for r in final] == [1, 2, 3, 4, 7, 8, 9, 10]


def _series_rows(spark, sf_dir):
    series = quote_jobs.tick_series(spark, sf_dir).select("instrument", "x", "hi", "low")
    by_key = {}
    for r in series.collect():
        by_key.setdefault(r["instrument"], []).append({"x": r["x"], "hi": r["hi"], "low": r["low"]})
    return series, by_key


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_tick_job_matches_model(spark, data_dir, sf):
    series, by_key = _series_rows(spark, os.path.join(data_dir, sf))
    expected = {}
    expected_rounds = {}
    for key, rows in by_key.items():
        labels, rounds = model.band_labels(rows)
        expected.update({(key, x): e for x, e in labels.items()})
        if rounds:
            expected_rounds[key] = rounds
    # whole layout, and a split layout that treats every instrument as hot
    for rows_per_bucket in (1_000_000, 40):
        parts = split_by_size(series, ["instrument"], "x", rows_per_bucket)
        results = [band_extrema(df, layout) for df, layout in parts]
        final = union_parts([r.extrema for r in results])
        got = {(r["instrument"], r["x"]): r["extrema"] for r in final.collect()}
        assert got == expected
        rounds = union_parts([r.rounds for r in results]).collect()
        got_rounds = {}
        for r in sorted(rounds, key=lambda r: r["round"]):
            got_rounds.setdefault(r["instrument"], []).append((r["n_in"], r["n_pruned"], r["n_collapsed"]))
        assert got_rounds == expected_rounds


def test_candidates_match_model(spark, data_dir):
    series, by_key = _series_rows(spark, os.path.join(data_dir, "sf0.001"))
    expected = set()
    for key, rows in by_key.items():
        expected |= {(key, r["x"], r["extrema"]) for r in model.candidates(rows)}
    got = {(r["instrument"], r["x"], r["extrema"])
           for r in quote_jobs.band_candidates_ticks(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert got == expected


def test_min_swing_zero_equals_plain_job(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    plain = quote_jobs.annotate_tick_bands(spark, sf)
    series = quote_jobs.tick_series(spark, sf).withColumn("_d", F.lit(0.0))
    parts = split_by_size(series, ["instrument"], "x")
    labelled = union_parts([band_extrema(df, layout, min_distance="_d").extrema for df, layout in parts])
    a = {r["tick_id"]: r["extrema"] for r in plain.where("extrema is not null").collect()}
    b = {r["tick_id"]: r["extrema"] for r in labelled.collect()}
    assert a == b


def _random_bands(seed, n_series=6):
    import random

    rnd = random.Random(seed)
    rows = []
    for k in range(n_series):
        n = rnd.choice([0, 1, 2, 3, 5, rnd.randint(6, 60)])
        mid = 0
        for i in range(n):
            mid += rnd.choice([-2, -1, 0, 0, 1, 2])
            spread = rnd.choice([0, 1, 1, 2, 3])
            rows.append((f"k{k}", float(i * 2 + rnd.choice([0, 1])), float(mid + spread), float(mid - spread)))
    return rows


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_random_small_bands_match_model(spark, seed):
    rows = _random_bands(seed)
    df = spark.createDataFrame(rows, "k string, x double, hi double, low double")
    by_key = {}
    for k, x, hi, low in rows:
        by_key.setdefault(k, []).append({"x": x, "hi": hi, "low": low})
    for d, converge in [(0.0, False), (1.0, False), (0.0, True)]:
        expected = {}
        for key, series in by_key.items():
            labels, _ = model.band_labels(series, d, converge)
            expected.update({(key, x): e for x, e in labels.items()})
        for rows_per_bucket in (1_000_000, 7):
            parts = split_by_size(df, ["k"], "x", rows_per_bucket)
            final = union_parts([band_extrema(p, layout, min_distance=d, converge=converge).extrema
                                 for p, layout in parts])
            got = {(r["k"], r["x"]): r["extrema"] for r in final.collect()}
            assert got == expected, (d, converge, rows_per_bucket)


def test_labels_are_attached_to_every_series_row_in_order(spark):
    series = spark.createDataFrame([("b", 2.0, "n"), ("b", 1.0, "m"), ("a", 3.0, "o"), ("a", 1.0, None)], "key string, x double, note string")
    labels = spark.createDataFrame([("b", 1.0, 9.0, "maxima"), ("a", 3.0, 9.0, "minima"), ("a", 7.0, 9.0, "maxima")],
                                   "key string, x double, hi double, extrema string")
    got = bands.attach_extrema(series, labels, ["key"]).collect()
    assert [tuple(r) for r in got] == [("a", 1.0, None, None), ("a", 3.0, "o", "minima"), ("b", 1.0, "m", "maxima"), ("b", 2.0, "n", None)]
    unkeyed = bands.attach_extrema(series.where("key = 'b'"), labels.where("key = 'b'").drop("key"), []).collect()
    assert [(r.x, r.extrema) for r in unkeyed] == [(1.0, "maxima"), (2.0, None)]
