"""Swing analytics against brute-force Python versions built from labelled rows."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import bar_jobs, quote_jobs, swing_jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def turns(spark, tables):
    """Labelled tick series rows per instrument, in time order, from the band job."""
    series, parts = quote_jobs.labelled_parts(spark, tables)
    rows = [r for df, _ in parts for r in df.where(F.col("extrema").isNotNull()).collect()]
    by = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["instrument"], r["ts"])):
        by[r["instrument"]].append(r)
    return series, by


def _legs(by_key):
    out = set()
    for key, ts in by_key.items():
        for a, b in zip(ts, ts[1:]):
            out.add((key, a["ts"], b["ts"], a["extrema"], b["extrema"], a["price"], b["price"],
                     b["price"] - a["price"], (b["ts"] - a["ts"]).total_seconds()))
    return out


def test_swing_legs(spark, tables, turns):
    _, by = turns
    got = {tuple(r) for r in swing_jobs.swing_legs(spark, tables).collect()}
    assert got == _legs(by)


def test_daily_counts_and_latest(spark, tables, turns):
    series, by = turns
    daily = defaultdict(lambda: [0, 0])
    for key, ts in by.items():
        for r in ts:
            daily[(key, r["ts"].date())][0 if r["extrema"] == "maxima" else 1] += 1
    got = {(r["instrument"], r["day"]): [r["n_maxima"], r["n_minima"]] for r in swing_jobs.daily_turn_counts(spark, tables).collect()}
    assert got == dict(daily)
    all_ts = defaultdict(list)
    for r in series.select("instrument", "ts").collect():
        all_ts[r["instrument"]].append(r["ts"])
    expected = {k: (v[-1]["ts"], v[-1]["extrema"], v[-1]["price"], sum(t > v[-1]["ts"] for t in all_ts[k]))
                for k, v in by.items()}
    got = {r["instrument"]: (r["ts"], r["extrema"], r["price"], r["n_after"]) for r in swing_jobs.latest_turns(spark, tables).collect()}
    assert got == expected


def test_amplitude_quantiles_within_rank_tolerance(spark, tables, turns):
    _, by = turns
    moves = defaultdict(list)
    for leg in _legs(by):
        moves[leg[0]].append(abs(leg[7]))
    for r in swing_jobs.swing_amplitude_quantiles(spark, tables).collect():
        values = sorted(moves[r["instrument"]])
        n = len(values)
        assert r["n_legs"] == n
        for q, v in [(0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])]:
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= tol for k in ranks)


def test_marked_turn_match(spark, tables, turns):
    _, by = turns
    marks = {(r["instrument"], r["ts"], "maxima" if r["kind"] == "peak" else "minima")
             for r in spark.read.parquet(os.path.join(tables, "marked_turns.parquet")).collect()}
    got = {r["instrument"]: r for r in swing_jobs.marked_turn_match(spark, tables).collect()}
    insts = {m[0] for m in marks}
    assert set(got) == insts
    for inst in insts:
        ms = [m for m in marks if m[0] == inst]
        ts = by.get(inst, [])
        def near(a, kind, others):
            return any(o[1] == kind and abs((o[0] - a).total_seconds()) <= 60 for o in others)
        matched_marks = sum(near(m[1], m[2], [(t["ts"], t["extrema"]) for t in ts]) for m in ms)
        matched_turns = sum(near(t["ts"], t["extrema"], [(m[1], m[2]) for m in ms]) for t in ts)
        r = got[inst]
        assert (r["n_marks"], r["n_matched_marks"], r["n_turns"], r["n_matched_turns"]) == \
            (len(ms), matched_marks, len(ts), matched_turns)


def test_bar_swing_legs(spark, tables):
    labelled = bar_jobs.annotate_bar_bands(spark, tables).where(F.col("extrema").isNotNull()).collect()
    by = defaultdict(list)
    for r in sorted(labelled, key=lambda r: (r["instrument"], r["bar_interval"], r["bar_start"])):
        price = r["low"] if r["extrema"] == "maxima" else r["high"]
        by[(r["instrument"], r["bar_interval"])].append({"ts": r["bar_start"], "extrema": r["extrema"], "price": price})
    expected = {(k[0], k[1], *leg[1:]) for k, v in by.items() for leg in _legs({k: v})}
    got = {tuple(r) for r in bar_jobs.bar_swing_legs(spark, tables).collect()}
    assert got == expected
