"""Plan shape: pruned scans, no single-partition exchanges for keyed series, split windows."""

import os

from pyspark.sql import Window, functions as F

from ridgeline.operators.bands import _run_summaries, collapse_runs, rolling_candidates
from ridgeline.operators.ordered import Prev, SeriesLayout, assign_buckets, scan
from ridgeline.plans import point_jobs, quote_jobs
from ridgeline.streaming import quotes as streams


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(quote_jobs.tick_band_series(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<tick_id:bigint,instrument:string,ts:timestamp,bid:double,ask:double>" in plan or \
        "struct<tick_id:bigint,instrument:string,ts:timestamp,bid:double,ask:double>" in plan
    assert "source_file" not in plan


def test_keyed_point_job_never_gathers_one_partition(spark, data_dir):
    plan = _plan(point_jobs.labelled_points(spark, os.path.join(data_dir, "sf0.001")))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(series_id" in plan


def test_split_scan_windows_within_key_and_bucket(spark):
    df = spark.createDataFrame([("a", float(i), float(i % 3)) for i in range(50)], "k string, x double, y double")
    split, layout = assign_buckets(df, ["k"], "x", 10)
    out = scan(split, layout, "x", [Prev("p", "y", 1)])
    rows = {r["x"]: r["p"] for r in out.collect()}
    assert rows[0.0] is None and all(rows[float(i)] == float((i - 1) % 3) for i in range(1, 50))


def test_rows_of_a_split_series_stay_in_their_bucket(spark):
    df = spark.createDataFrame([(float(i), float(i % 3)) for i in range(50)], "x double, y double")
    split, layout = assign_buckets(df, [], "x", 10)
    for table in (split, scan(split, layout, "x", [Prev("p", "y", 1)])):
        ranked = table.select("*", F.row_number().over(Window.partitionBy(layout.bucket).orderBy("x")))
        assert "Exchange hashpartitioning" not in _plan(ranked)


def test_only_runs_across_buckets_are_moved(spark):
    rows = [("a", float(i), 2.0 + i % 7, 1.0 + i % 7, "maxima" if i // 9 % 2 or i % 5 == 0 else "minima") for i in range(80)]
    df = spark.createDataFrame(rows, "k string, x double, hi double, low double, extrema string")
    split, layout = assign_buckets(df, ["k"], "x", 4)
    assert "Exchange hashpartitioning" not in _plan(_run_summaries(split, layout, "x", "hi", "low")).split("LeftAnti")[0]
    whole = collapse_runs(df, SeriesLayout(("k",)))
    assert sorted(collapse_runs(split, layout).select(df.columns).collect()) == sorted(whole.collect())


def test_collapsed_series_stay_in_their_partition(spark):
    schema = "k string, x double, hi double, low double, extrema string"
    candidates = spark.createDataFrame([("a", float(i), 2.0 + i % 3, 1.0 + i % 3, "maxima") for i in range(9)], schema)
    assert _plan(rolling_candidates(candidates, SeriesLayout(("k",)), distinct=False)).count("Exchange hashpartitioning") == 1


def test_turn_streams_keep_only_the_columns_they_need_and_build_each_series_once(spark, tmp_path, monkeypatch):
    landing, out, built = str(tmp_path / "in"), str(tmp_path / "out"), []
    # Quotes made up for this test.
    prices = [5.0, 9.0, 4.0, 8.0, 3.0, 7.0]
    values = ", ".join(f"({k}, 'AB', 'V', timestamp_seconds({k}), timestamp_seconds({k}), {p}D, {p + 0.5}D, 1, 1, null, 'f')"
                       for k, p in enumerate(prices))
    names = ", ".join(streams.QUOTE_COLUMNS)
    spark.sql(f"select * from values {values} as t({names})").selectExpr(
        *[f"cast({c.rsplit(' ', 1)[0]} as {c.rsplit(' ', 1)[1]}) {c.split()[0]}" for c in streams.QUOTE_SCHEMA.split(", ")]
    ).coalesce(1).write.parquet(landing)
    save = streams.save
    monkeypatch.setattr(streams, "save", lambda df: built.append(df.columns) or save(df))
    instruments = spark.createDataFrame([("AB",)], "instrument string")
    streams.start_turns(spark, landing, instruments, out, str(tmp_path / "ckpt"), "mid").awaitTermination()
    assert set(spark.read.parquet(f"{out}/quotes").columns) == {"tick_id", "instrument", "ts", "bid", "ask", "_part"}
    assert ["instrument", "ts", "tick_id", "x", "hi", "low"] in built
    turns = {(r["ts"].second, r["extrema"]) for r in streams.read_turns(spark, out, "mid").collect()}
    assert turns == {(1, "maxima"), (2, "minima"), (3, "maxima"), (4, "minima")}


def test_copies_are_suppressed_across_batches_without_a_state_store(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    instruments = spark.createDataFrame([("AB",)], "instrument string")
    # Made-up deliveries: ticks 1 and 3 come again, within a delivery and in later ones; tick 3 has no known instrument.
    for ids in ([1, 2, 1], [3, 1], [3, 4, 2]):
        quotes = spark.createDataFrame([(i, "XY" if i == 3 else "AB", 1.0) for i in ids], "tick_id long, instrument string, bid double")
        columns = {"ts": "timestamp_seconds(tick_id)", "ask": "bid + 1"}
        quotes.selectExpr(*[f"cast({c.split()[0] if c.split()[0] in quotes.columns else columns.get(c.split()[0], 'null')} as {c.split()[1]}) {c.split()[0]}"
                            for c in streams.QUOTE_SCHEMA.split(", ")]).coalesce(1).write.mode("append").parquet(landing)
        # Each delivery is a run of its own, as after a stop.
        streams.start_quarantine(spark, landing, instruments, out, ckpt).awaitTermination()
    assert sorted(r["tick_id"] for r in streams.read_clean(spark, out).collect()) == [1, 2, 4]
    assert [(r["tick_id"], r["reason"]) for r in streams.read_quarantine(spark, out).collect()] == [(3, "unknown_instrument")]
    assert not (tmp_path / "ckpt" / "state").exists()
