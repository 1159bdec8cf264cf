"""Physical-plan properties and data invariants of the registered jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cellarhouse.operators import revenue
from cellarhouse.plans import jobs
from tests.helpers import data_dir, spark_rows

BATCH_JOBS = [
    "order_lines", "contact_cleaning", "customer_first_orders", "customer_latest_rows", "dim_customers",
    "dim_products", "transaction_classification", "revenue_ledger", "amount_perturbation",
    "facebook_clean", "instagram_clean", "campaign_clean", "load_event_calendar",
    "calendar_overlap_check", "dim_date", "revenue_daily", "social_daily", "product_summary",
    "customer_order_metrics", "customer_top_product", "ltv_buckets", "engagement_status",
    "customer_summary", "revenue_trend", "revenue_year_over_year", "event_revenue", "lifetime_sales",
    "revenue_by_calendar", "order_bank_reconciliation", "sales_by_age_band", "revenue_by_segment",
    "top_customers", "retention_flags", "top_cities", "monthly_active_customers", "customer_cohorts",
    "product_monthly_sales", "product_status", "social_engagement", "email_performance",
    "audience_trend", "top_campaigns", "approx_distinct_customers_by_month",
    "approx_order_value_quantiles", "approx_orders_per_product", "approx_top_products",
    "pseudonymize_customers", "mask_columns", "randomize_metrics", "product_price_history",
    "export_lateness", "campaign_weekday_performance", "repeat_purchase_interval",
    "bank_duplicate_lines", "event_uplift", "category_monthly_sales",
]

# Jobs whose single-partition step works on input bounded by construction:
# one row per partition (row numbering), per rollup group or per hash bucket.
BOUNDED_SINGLE_PARTITION = {"social_daily", "product_status", "lifetime_sales", "approx_top_products"}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_no_cross_join_and_bounded_single_partitions(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, name


def test_scans_read_only_needed_columns_and_push_filters(spark):
    df = jobs.customer_order_metrics(spark, data_dir("sf0.001"))
    plan = formatted_plan(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    needed = {"order_num:bigint", "cust_num:bigint", "order_date:date", "order_total:decimal(12,2)"}
    assert schemas and all(set(re.split(r",(?![^(]*\))", s)) <= needed for s in schemas)
    ledger = jobs.revenue_daily(spark, data_dir("sf0.001"))
    plan = formatted_plan(ledger)
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "IsNotNull(bank_amount)" in pushed and "GreaterThanOrEqual(bank_date" in pushed
    assert "bank_memo" not in " ".join(re.findall(r"ReadSchema: struct<[^>]*>", plan))


def test_dimension_keys_are_unique(spark):
    folder = data_dir("odd")
    for name, key in (("dim_customers", "cust_num"), ("dim_products", "prod_SKU"),
                      ("dim_date", "date_key"), ("customer_summary", "cust_num")):
        df = getattr(jobs, name)(spark, folder)
        assert df.count() == df.select(key).distinct().count(), name
        assert df.where(F.col(key).isNull()).count() == 0, name


def test_marts_add_up_to_the_ledger(spark):
    x = jobs.Exports(spark, data_dir("odd"))
    ledger = x.ledger()
    window = ledger.where(F.col("transaction_date").between("2021-01-01", "2026-01-01"))
    total = window.agg(F.sum("transaction_amount")).first()[0]
    assert revenue.revenue_daily(ledger).agg(F.sum("total_revenue")).first()[0] == total
    everything = ledger.agg(F.sum("transaction_amount")).first()[0]
    levels = {r.level: r.total_revenue for r in revenue.lifetime_sales(ledger).where("level = 'all'").collect()}
    assert levels["all"] == everything
    trend = revenue.revenue_trend(ledger).groupBy("grain").agg(F.sum("total_revenue").alias("t")).collect()
    assert {r.grain: r.t for r in trend} == {"month": everything, "quarter": everything}


@pytest.mark.parametrize("name", ["customer_summary", "customer_top_product", "social_daily",
                                  "product_status", "top_cities", "approx_order_value_quantiles"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
