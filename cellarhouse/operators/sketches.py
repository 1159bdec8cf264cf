"""Approximate order statistics with stated error bounds.

These answer the same questions as the exact marts at a fraction of the
shuffle: sketches are merged map-side and only fixed-size sketch states cross
the network, never the distinct values themselves.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). They are exact
  for small groups and have about 0.8% relative standard error at
  ``lg_k=14``, so a 5% bound is more than six standard errors away.
* Quantiles use ``percentile_approx``, whose result is an actual input value
  with a rank error of at most ``1/accuracy`` of the group size.
* Heavy hitters use ``approx_top_k`` (a frequent-items sketch) whose count error
  is bounded by a small fraction of all rows. Keys are hashed into buckets and
  each bucket keeps its own sketch, so sketches are merged on many reducers
  rather than all in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarhouse.functions.calendar import month_start
from cellarhouse.functions.text import sku_key

HLL_LG_K = 14
QUANTILE_ACCURACY = 1_000
HEAVY_HITTER_BUCKETS = 64
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """HyperLogLog estimate of the distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_customers_by_month(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per month (null customers not counted)."""
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month_start"))
            .agg(F.coalesce(approx_distinct("cust_num", lg_k), F.lit(0.0)).alias("approx_customers")))


def order_values(lines: DataFrame) -> DataFrame:
    """One row per order: its value (sum of line totals) and its month (that of
    its earliest dated line)."""
    return (lines.where(F.col("order_num").isNotNull())
            .groupBy("order_num")
            .agg(F.sum("order_total").alias("order_value"),
                 F.min("order_date").alias("first_date"))
            .where(F.col("order_value").isNotNull() & F.col("first_date").isNotNull())
            .select("order_num", "order_value", month_start("first_date").alias("month_start")))


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per month."""
    orders = order_values(lines)
    q = F.percentile_approx("order_value", list(QUANTILES), accuracy)
    per = orders.groupBy("month_start").agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
    return per.select("month_start", "order_count",
                      *[F.col("q")[i].cast("decimal(22,2)").alias(f"p{int(round(p * 100))}")
                        for i, p in enumerate(QUANTILES)])


def approx_orders_per_product(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct orders containing each SKU key."""
    return (lines.where(F.col("prod_SKU").isNotNull())
            .groupBy(sku_key("prod_SKU").alias("prod_SKU"))
            .agg(F.coalesce(approx_distinct("order_num", lg_k), F.lit(0.0)).alias("approx_orders")))


def approx_top_products(lines: DataFrame, min_share: float = 0.01, slack: float = 0.1,
                        max_tracked: int = 16_384, buckets: int = HEAVY_HITTER_BUCKETS) -> DataFrame:
    """Heavy-hitter SKU keys by order-line count.

    Guarantees, with N the number of lines with a SKU: every key holding at
    least ``min_share`` of N appears, none below ``(1 - slack) * min_share``
    appears, and each count is within ``slack * min_share / 10`` of N (0.1% of
    N with the defaults). Each key falls in exactly one hash bucket, and a
    bucket's frequent-items sketch tracking ``max_tracked`` keys keeps its count
    error near ``3.5 / max_tracked`` of that bucket's rows, far inside the
    bound, so keys are cut at the midpoint share. Buckets are merged on
    separate reducers; only one row per bucket meets the grand total.
    """
    cut = min_share * (1 - slack / 2)
    k = int(1 / cut) + 1  # no more keys than this can reach the cut
    keyed = lines.where(F.col("prod_SKU").isNotNull()).select(sku_key("prod_SKU").alias("sku"))
    bucket = F.pmod(F.xxhash64("sku"), F.lit(buckets))
    per = keyed.groupBy(bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(sku, {k}, {max_tracked})").alias("top"))
    # One row per bucket, so the grand total is a window over at most ``buckets`` rows.
    per = per.withColumn("n", F.sum("_n").over(Window.partitionBy()))
    items = per.select("n", F.explode("top").alias("t"))
    return (items.select(F.col("t.item").alias("prod_SKU"), F.col("t.count").cast("double").alias("approx_lines"), "n")
            .where(F.col("approx_lines") >= F.col("n") * F.lit(cut))
            .select("prod_SKU", "approx_lines"))
