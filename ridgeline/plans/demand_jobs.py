"""Turns of demand over calendar dates, from orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.columns import is_number
from ridgeline.operators.band_job import annotate_band
from ridgeline.operators.ordered import split_by_size, union_parts
from ridgeline.operators.points import annotate_series
from ridgeline.plans.lineage import checkpoint
from ridgeline.sources.quotes import read_table


def brand_demand_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Daily shipped quantity of each brand, with its peaks and troughs over the dates that have shipments.

    Lines without a part, quantity, date or brand are left out.  Quantities
    are summed by part and date before brands are looked up, so a part with
    very many lines is never gathered in one task.
    """
    lines = read_table(spark, tables, "lineitem").select(
        F.col("l_partkey").alias("p_partkey"), F.col("l_shipdate").cast("date").alias("ship_date"),
        F.col("l_quantity").cast("double").alias("quantity"))
    lines = lines.where(F.col("p_partkey").isNotNull() & F.col("ship_date").isNotNull() & is_number("quantity"))
    brands = read_table(spark, tables, "part").select("p_partkey", F.col("p_brand").alias("brand")).dropna()
    by_part = lines.groupBy("p_partkey", "ship_date").agg(F.sum("quantity").alias("quantity"))
    daily = checkpoint(by_part.join(brands, "p_partkey").groupBy("brand", "ship_date").agg(F.sum("quantity").alias("quantity")))
    return union_parts([
        annotate_series(df, layout, "ship_date", "quantity").select(
            "brand", "ship_date", "quantity", "extrema", "extrema_index")
        for df, layout in split_by_size(daily, ["brand"], "ship_date")])


def order_value_turns(spark: SparkSession, tables: str) -> DataFrame:
    """Daily average order value of each market segment, with the peaks and troughs that stand out from the noise.

    A date's band reaches one standard error to both sides of the mean, so only moves beyond it count as turns.
    Dates with fewer than two orders have no point.  Orders without a customer, segment, date or price are left out.
    """
    orders = read_table(spark, tables, "orders").select(
        F.col("o_custkey").alias("c_custkey"), F.col("o_orderdate").cast("date").alias("order_date"),
        F.col("o_totalprice").cast("double").alias("price"))
    orders = orders.where(F.col("order_date").isNotNull() & is_number("price"))
    segments = read_table(spark, tables, "customer").select("c_custkey", F.col("c_mktsegment").alias("segment")).dropna()
    daily = orders.join(segments, "c_custkey").groupBy("segment", "order_date").agg(
        F.count("*").alias("n_orders"), F.avg("price").alias("mean_value"), F.stddev_samp("price").alias("_spread"))
    error = F.col("_spread") / F.sqrt("n_orders")
    points = checkpoint(daily.where("n_orders >= 2").select(
        "segment", "order_date", "n_orders", "mean_value", (F.col("mean_value") + error).alias("hi"),
        (F.col("mean_value") - error).alias("low")))
    return union_parts([
        annotate_band(df, layout, "order_date").select(*points.columns, "extrema")
        for df, layout in split_by_size(points, ["segment"], "order_date")])
