"""Written tables cut lineage; scratch blocks remove only the tables written inside them."""

import io
import os
import threading
from contextlib import redirect_stdout

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridgeline.operators import pruning
from ridgeline.operators.ordered import SeriesLayout
from ridgeline.plans.lineage import checkpoint, checkpoint_by_key, scratch_tables


def plan_of(df):
    with redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def _folder(df):
    return df.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]


def test_nested_blocks_keep_and_threads(spark):
    df = spark.range(5)
    outside = checkpoint(df)
    with scratch_tables(spark):
        with scratch_tables(spark):
            pass
        outer = checkpoint(df)
        with scratch_tables(spark):
            inner = checkpoint(df)
            kept = checkpoint(df, keep=True)
        assert not os.path.isdir(_folder(inner))
        assert os.path.isdir(_folder(outer))
        other = []
        worker = threading.Thread(target=lambda: other.append(checkpoint(df)))
        worker.start()
        worker.join()
        after_inner = checkpoint(df)
    assert not os.path.isdir(_folder(outer)) and not os.path.isdir(_folder(after_inner))
    # tables written outside any block, kept ones, and another thread's are left
    assert os.path.isdir(_folder(outside)) and os.path.isdir(_folder(kept)) and os.path.isdir(_folder(other[0]))
    assert sorted(r.id for r in kept.collect()) == list(range(5))


def test_results_are_written_where_asked_and_leave_nothing_else(spark, scratch):
    from ridgeline.plans.lineage import checkpoint, checkpoint_dir, written

    folder = checkpoint_dir(spark).removeprefix("file:") + "/ridgeline-tables"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    table = written(spark, lambda: checkpoint(spark.range(3)).withColumnRenamed("id", "n"), "numbers", scratch + "/numbers")
    assert sorted(r.n for r in spark.read.parquet(scratch + "/numbers").collect()) == [0, 1, 2] == sorted(r.n for r in table.collect())
    assert set(os.listdir(folder)) == before


def test_tables_dealt_by_key_need_no_shuffle_and_leave_no_entry(spark):
    rows = spark.range(500).selectExpr("if(id % 9 = 0, null, id % 9) AS `series key`", "id AS x", "id * 2 AS y")
    before = [t.name for t in spark.catalog.listTables()]
    with scratch_tables(spark):
        table = checkpoint_by_key(rows.repartition(4, "series key"), ["series key"], 4)
        assert [t.name for t in spark.catalog.listTables()] == before
        following = table.withColumn("next", F.lead("y").over(Window.partitionBy("series key").orderBy("x")))
        assert "Exchange" not in plan_of(following)
        assert sorted(map(tuple, table.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
        folder = table.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_only_the_first_pruning_round_shuffles_candidates(spark, monkeypatch):
    # Made-up bands: waves within waves, so that pruning takes several rounds.
    heights = [10 * ((i * 7) % 11) + (i * i) % 23 for i in range(240)]
    rows = [(f"s{i % 3}", float(i), h + 4.0, h - 4.0, "maxima" if i // 3 % 2 else "minima") for i, h in enumerate(heights)]
    candidates = spark.createDataFrame(rows, "k string, x double, hi double, low double, extrema string")
    plans, summaries = [], pruning._run_summaries

    def noted(pruned, *args):
        plans.append(plan_of(pruned))
        return summaries(pruned, *args)

    monkeypatch.setattr(pruning, "_run_summaries", noted)
    pruning.prune_extrema(candidates, SeriesLayout(("k",)), distance=20.0, converge=True)
    assert len(plans) > 2
    assert ["hashpartitioning" in plan for plan in plans] == [True] + [False] * (len(plans) - 1)
