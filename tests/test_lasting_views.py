"""Published views: same rows as the jobs, seen by other sessions, live after a reload."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarhouse.operators import customers as cust
from cellarhouse.operators import marketing as mkt
from cellarhouse.plans import jobs, refresh, views
from cellarhouse.session import source_path
from cellarhouse.sources.store import TableStore
from tests.helpers import data_dir


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_views_equal_their_jobs(spark, scratch, scale):
    folder, store = data_dir(scale), TableStore(spark, scratch)
    refresh.reload(spark, folder, store)
    refresh.gold_publish(spark, store)
    accepted = {n: refresh.silver_table(store, n) for n in refresh.SILVER_TABLES}
    assert same(spark.table("vw_revenue_daily"), jobs.revenue.revenue_daily(accepted["revenue_ledger"]))
    assert same(spark.table("fact_sm_data"), mkt.social_daily(accepted["facebook_clean"], accepted["instagram_clean"]))
    assert same(spark.table("vw_prod_summary"), jobs.products.product_summary(accepted["order_lines"], accepted["dim_products"]))
    assert same(spark.table("vw_cust_summary"), cust.customer_summary(accepted["dim_customers"], accepted["order_lines"], accepted["dim_products"],
                                                                      as_of=F.localtimestamp()))


def test_other_sessions_see_a_reload_without_publishing_again(spark, scratch):
    folder, store = data_dir("sf0.001"), TableStore(spark, f"{scratch}/warehouse")
    few = f"{scratch}/exports"
    for name in ("order_details", "bank_feed", "facebook_daily", "instagram_daily"):
        spark.read.parquet(source_path(spark, folder, name)).limit(500).write.parquet(f"{few}/{name}.parquet")
    sources = ["order_details", "bank_feed", "facebook_daily", "instagram_daily"]
    refresh.reload(spark, few, store, sources=sources)
    views.publish(spark, store)
    count = lambda: {v: spark.newSession().table(v).count() for v in views.VIEWS}
    first = count()
    refresh.reload(spark, folder, store, sources=sources)
    second = count()
    assert all(second[v] > first[v] for v in views.VIEWS)
    assert second["vw_cust_summary"] == refresh.bronze_table(store, "order_details").filter("cust_num is not null").select("cust_num").distinct().count()
    assert spark.table("vw_cust_summary").count() == second["vw_cust_summary"]  # the publishing session too
    rejected = refresh.quarantine(store, "order_details").count()
    refresh.reload(spark, folder, store, sources=sources)
    assert count() == second and refresh.quarantine(store, "order_details").count() == rejected
