"""Point operators: the 13-point worked example and properties on random series."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridgeline.operators import points
from ridgeline.operators.ordered import SeriesLayout, split_by_size, union_parts

XS = [0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 5.1, 5.2, 5.5]
YS = [0, 0.5, 1, 1, 0.5, 0, 0, 0, 0.5, -0.5, -0.5, -0.5, -1]
WHOLE = SeriesLayout(("k",))


def _series(spark, xs, ys, key="a"):
    rows = [(i, key, float(x), float(y)) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "point_id long, k string, x double, y double")


def test_worked_example(spark):
    df = _series(spark, XS, YS)
    slopes = points.slope(df, WHOLE)
    assert slopes.count() == 12
    reduced = {r["x"]: (r["extrema"], r["extrema_index"]) for r in points.reduced_extrema(slopes, WHOLE).collect()}
    assert reduced == {1.0: ("maxima", 0), 2.5: ("minima", 1), 4.0: ("maxima", 2)}
    complete = {r["x"]: (r["extrema"], r["extrema_index"])
                for r in points.complete_extrema(slopes, points.reduced_extrema(slopes, WHOLE), WHOLE, ["point_id"]).collect()}
    expected = {1.0: ("maxima", 0), 1.5: ("maxima", 0), 2.5: ("minima", 1), 3.0: ("minima", 1),
                3.5: ("minima", 1), 4.0: ("maxima", 2)}
    assert complete == expected
    annotated = {r["x"]: (r["extrema"], r["extrema_index"]) for r in points.annotate_series(df, WHOLE).collect()}
    assert {x: v for x, v in annotated.items() if v[0]} == expected
    assert len(annotated) == 13


def _labels(df, layout):
    return {(r["k"], r["x"]): (r["extrema"], r["extrema_index"]) for r in points.annotate_series(df, layout).collect()}


series_strategy = st.lists(
    st.lists(st.integers(min_value=-2, max_value=2), min_size=0, max_size=25), min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series_strategy)
def test_properties(spark, values):
    rows = [(i * 100 + j, f"s{i}", float(j) * 0.5, float(v)) for i, ys in enumerate(values) for j, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "point_id long, k string, x double, y double")
    whole = _labels(df, WHOLE)
    # negating y swaps the labels and keeps the indexes
    swap = {"maxima": "minima", "minima": "maxima", None: None}
    negated = _labels(df.withColumn("y", -F.col("y")), WHOLE)
    assert negated == {k: (swap[e], i) for k, (e, i) in whole.items()}
    # splitting every series into tiny buckets changes nothing
    split = union_parts([points.annotate_series(d, layout).select("k", "x", "extrema", "extrema_index")
                         for d, layout in split_by_size(df, ["k"], "x", 3)])
    assert {(r["k"], r["x"]): (r["extrema"], r["extrema_index"]) for r in split.collect()} == whole
    # row order and partitioning change nothing
    shuffled = df.repartition(3).orderBy(F.rand(7))
    assert _labels(shuffled, WHOLE) == whole
