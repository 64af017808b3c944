"""Split (bucketed) ordered scans must equal whole-series windows exactly."""

import random

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import ordered
from ridgeline.operators.ordered import (
    ChangeCount, FillBackward, FillForward, Next, Prev, RunningSum, SeriesLayout, assign_buckets, most_rows_whole, scan,
    split_by_size,
)

def specs():
    return [
        Prev("p1", "v", 1), Prev("p2", "v", 2), Next("n1", "v", 1), Next("n2", "v", 2),
        RunningSum("cs", F.when(F.col("v") > 0, 1).otherwise(0), "rows"),
        RunningSum("cr", F.lit(1), "reverse"),
        RunningSum("cg", F.lit(1), "range"),
        FillForward("ff", F.when(F.col("v") != 0, F.col("x"))),
        FillForward("fx", F.when(F.col("v") != 0, F.col("x")), inclusive=False),
        FillBackward("fb", F.when(F.col("v") != 0, F.col("v"))),
        FillBackward("fi", F.when(F.col("v") != 0, F.col("v")), inclusive=True),
        ChangeCount("ch", "g", "rows"),
        ChangeCount("chr", "g", "range"),
    ]


def _rows(seed, n_keys=4, max_len=40):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        n = rnd.choice([0, 1, 2, 3, rnd.randint(4, max_len)])
        xs = sorted(rnd.sample(range(1000), n))
        for x in xs:
            # small values force flats and ties; some nulls
            v = rnd.choice([None, -1, 0, 0, 1, 2])
            g = rnd.choice(["a", "b", None])
            rows.append((k, float(x), v, g, x % 3))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("rows_per_bucket", [1, 2, 5])
def test_split_equals_whole(spark, seed, rows_per_bucket):
    df = spark.createDataFrame(_rows(seed), "k int, x double, v int, g string, t int")
    whole = scan(df, SeriesLayout(("k",)), ["x", "t"], specs())
    split_df, layout = assign_buckets(df, ["k"], "x", rows_per_bucket)
    split = scan(split_df, layout, ["x", "t"], specs()).drop(layout.bucket)
    a = sorted(map(tuple, whole.collect()), key=repr)
    b = sorted(map(tuple, split.collect()), key=repr)
    assert a == b


def test_unkeyed_series(spark):
    df = spark.createDataFrame([(r[1] + 1000 * r[0], r[2], r[3], r[4]) for r in _rows(7)], "x double, v int, g string, t int")
    whole = scan(df, SeriesLayout(()), "x", specs())
    split_df, layout = assign_buckets(df, [], "x", 3)
    split = scan(split_df, layout, "x", specs()).drop(layout.bucket)
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)


def test_buckets_have_equal_depth_on_a_bursty_series(spark):
    # 1900 rows crowd into x < 1 and 100 rows spread to x = 1e6: equal-width
    # ranges would put almost everything into the first bucket.
    rows = [("hot", i / 2000.0) for i in range(1900)] + [("hot", 1e4 * i) for i in range(1, 101)]
    rows += [("cool", float(i)) for i in range(30)] + [("hot", None), ("hot", 0.5), ("hot", 0.5)]
    df = spark.createDataFrame(rows, "k string, x double")
    split, layout = assign_buckets(df, ["k"], "x", 200)
    got = split.collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes[(r["k"], r[layout.bucket])] = sizes.get((r["k"], r[layout.bucket]), 0) + 1
    assert len([s for (k, _), s in sizes.items() if k == "hot"]) >= 5
    assert max(sizes.values()) <= 600
    for k in ("hot", "cool"):
        pairs = sorted(((r["x"] is not None, r["x"] or 0.0), r[layout.bucket]) for r in got if r["k"] == k)
        buckets = [b for _, b in pairs]
        assert buckets == sorted(buckets)
    assert len({r[layout.bucket] for r in got if r["x"] == 0.5}) == 1


def test_series_are_split_only_when_they_would_hold_up_the_others(spark, monkeypatch):
    # Made-up sizes for the session's 4 cores: series of up to half of all rows stay whole.
    monkeypatch.setattr(ordered, "DEFAULT_ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(ordered, "SPLIT_COST", 2)
    rows = [("a", float(i)) for i in range(30)] + [(k, float(i)) for k in "bcde" for i in range(20)]
    df = spark.createDataFrame(rows, "k string, x double")
    assert [layout.bucket for _, layout in split_by_size(df, ["k"], "x")] == [None]
    # Alone, the same series is most of the work, unless others run at the same time.
    alone = df.where("k = 'a'")
    assert [layout.bucket for _, layout in split_by_size(alone, ["k"], "x")] == [None, "_bucket"]
    assert [layout.bucket for _, layout in split_by_size(alone, ["k"], "x", rows=110)] == [None]
    assert most_rows_whole(10**12, 100) == ordered.MOST_ROWS_WHOLE
