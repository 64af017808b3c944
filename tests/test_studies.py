"""Chart patterns, moves around turns and order values against plain walks over made-up rows."""

import datetime as dt
import math
import random
from bisect import bisect_right
from statistics import mean, stdev

import pytest
from band_model import band_labels

from ridgeline.operators.ordered import assign_buckets, split_by_size, union_parts
from ridgeline.plans import demand_jobs, study_jobs

START = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def rows():
    """Labelled rows of three series; most turns alternate."""
    pick, made = random.Random(8), []
    for name in "abc":
        kinds = ["maxima", "minima"]
        for k in range(300):
            kind = None
            if pick.random() < 0.4:
                kind = kinds[0]
                kinds = kinds[::-1] if pick.random() < 0.9 else kinds
            level = {None: 10, "maxima": 13, "minima": 7}[kind] + pick.randint(-3, 3)
            made.append((name, float(k), START + dt.timedelta(minutes=k * 7), level + 0.5, level - 0.5, kind,
                         level - 0.5 if kind == "maxima" else level + 0.5 if kind else None, 1.0))
    return made


def plain_patterns(rows):
    found = set()
    for name in "abc":
        own = [r for r in rows if r[0] == name]
        turns = [k for k, r in enumerate(own) if r[5]]
        for at, end in enumerate(turns):
            for size, pattern in ((3, "double"), (5, "head_shoulders")):
                some = [own[k] for k in turns[max(0, at - size + 1) : at + 1]]
                if len(some) < size or any(a[5] == b[5] for a, b in zip(some, some[1:])):
                    continue
                p, top = [r[6] for r in some], some[0][5] == "maxima"
                if abs(p[0] - p[-1]) > 1 or size == 5 and not (p[2] - max(p[0], p[4]) > 1 if top else min(p[0], p[4]) - p[2] > 1):
                    continue
                neck = (min if top else max)(p[1::2])
                stop = turns[at + 1] if at + 1 < len(turns) else len(own) - 1
                broken = next((r[2] for r in own[end + 1 : stop + 1] if (r[3] < neck if top else r[4] > neck)), None)
                found.add((name, pattern, some[0][2], some[-1][2], some[0][5], neck, broken))
    return found


@pytest.mark.parametrize("split", [False, True])
def test_patterns_match_a_walk(spark, rows, split):
    table = spark.createDataFrame(rows, "instrument string, x double, ts timestamp, hi double, low double, extrema string, price double, d double")
    parts = [assign_buckets(table, ["instrument"], "x", 100)] if split else split_by_size(table, ["instrument"], "x")
    got = [tuple(r) for r in union_parts([study_jobs.patterns_of(df, layout) for df, layout in parts]).collect()]
    expected = plain_patterns(rows)
    assert len(got) == len(expected) and set(got) == expected
    assert {r[1] for r in got} == {"double", "head_shoulders"} and any(r[6] for r in got)


def test_moves_match_a_search(spark, rows):
    pick = random.Random(2)
    own = [r for r in rows if pick.random() < 0.5]
    series = spark.createDataFrame([(r[0], r[2], r[3]) for r in own], "instrument string, ts timestamp, mid double")
    turns = [(r[0], r[2], r[5], r[3]) for r in own if r[5]]
    got = study_jobs.moves_around(series, spark.createDataFrame(turns, "instrument string, ts timestamp, extrema string, mid double"))
    expected = []
    for name, ts, kind, mid in turns:
        times = [r[2] for r in own if r[0] == name]
        mids = [r[3] for r in own if r[0] == name]
        for offset in study_jobs.OFFSETS:
            at = bisect_right(times, ts + dt.timedelta(minutes=offset))
            if at and ts + dt.timedelta(minutes=offset) <= times[-1]:
                expected.append((name, kind, offset, 10000 * (mids[at - 1] / mid - 1)))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_order_values_by_segment_and_date(spark, tmp_path):
    pick = random.Random(6)
    customers = [(k, "AB"[k % 2] if k else None) for k in range(20)]
    orders = [(pick.randrange(25), START.date() + dt.timedelta(days=pick.randrange(60)), pick.uniform(1, 100)) for _ in range(900)]
    orders += [(1, None, 5.0), (1, START.date(), float("nan")), (None, START.date(), 1.0), (2, dt.date(2030, 1, 1), 3.0)]
    spark.createDataFrame(customers, "c_custkey long, c_mktsegment string").write.parquet(f"{tmp_path}/customer.parquet")
    spark.createDataFrame(orders, "o_custkey long, o_orderdate date, o_totalprice double").write.parquet(f"{tmp_path}/orders.parquet")
    got = demand_jobs.order_value_turns(spark, str(tmp_path)).orderBy("segment", "order_date").collect()
    segment, groups = dict(customers), {}
    for customer, day, price in orders:
        if segment.get(customer) and day and not math.isnan(price):
            groups.setdefault((segment[customer], day), []).append(price)
    groups = {k: v for k, v in sorted(groups.items()) if len(v) > 1}
    assert [(r.segment, r.order_date, r.n_orders) for r in got] == [(*k, len(v)) for k, v in groups.items()]
    for r, v in zip(got, groups.values()):
        assert (r.mean_value, r.hi - r.mean_value) == pytest.approx((mean(v), stdev(v) / len(v) ** 0.5))
    for name in "AB":
        own = [r for r in got if r.segment == name]
        labels, _ = band_labels([{"x": (r.order_date - START.date()).days, "hi": r.hi, "low": r.low} for r in own])
        assert {(r.order_date - START.date()).days: r.extrema for r in own if r.extrema} == labels
        assert labels
