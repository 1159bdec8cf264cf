"""Approximate queries stay within their stated bounds of exact answers, and
distributed ranking equals a single ordered numbering."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellarhouse.functions.text import sku_key
from cellarhouse.operators import ranking, sketches
from cellarhouse.plans import jobs
from tests.helpers import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark):
    return jobs.Exports(spark, data_dir(request.param)).lines().cache()


def test_distinct_customers_within_five_percent(lines):
    exact = {r.m: r.n for r in lines.where(F.col("order_date").isNotNull())
             .groupBy(F.trunc("order_date", "month").alias("m"))
             .agg(F.countDistinct("cust_num").alias("n")).collect()}
    approx = {r.month_start: r.approx_customers
              for r in sketches.approx_distinct_customers_by_month(lines).collect()}
    assert set(approx) == set(exact)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n, (m, approx[m], n)


def test_orders_per_product_within_five_percent(lines):
    exact = {r.k: r.n for r in lines.where(F.col("prod_SKU").isNotNull())
             .groupBy(sku_key("prod_SKU").alias("k")).agg(F.countDistinct("order_num").alias("n")).collect()}
    approx = {r.prod_SKU: r.approx_orders for r in sketches.approx_orders_per_product(lines).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_order_value_quantiles_within_one_percent_of_rank(lines):
    orders = sketches.order_values(lines)
    values = {}
    for r in orders.select("month_start", "order_value").collect():
        values.setdefault(r.month_start, []).append(r.order_value)
    got = sketches.approx_order_value_quantiles(lines).collect()
    assert {r.month_start for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.month_start])
        n = len(vals)
        assert r.order_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (r.month_start, q, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_heavy_hitters_meet_their_guarantees(lines):
    keyed = lines.where(F.col("prod_SKU").isNotNull()).select(sku_key("prod_SKU").alias("k"))
    n = keyed.count()
    exact = {r.k: r["count"] for r in keyed.groupBy("k").count().collect()}
    got = {r.prod_SKU: r.approx_lines for r in sketches.approx_top_products(lines).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_global_row_number_matches_single_window(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 1009).alias("b"), F.col("id"))
    order = [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]
    got = {r.id: r.rn for r in ranking.global_row_number(df, order, "rn").collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_top_k_numbers_the_first_rows(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 10).alias("g"))
    got = [(r.r, r.id) for r in ranking.top_k(df, [F.col("g").desc(), F.col("id").asc()], 3, "r").collect()]
    assert sorted(got) == [(1, 9), (2, 19), (3, 29)]
