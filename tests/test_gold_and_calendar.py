"""Gold marts, calendar and checks on hand-built rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellarhouse.functions.segments import engagement_status, ltv_bucket
from cellarhouse.operators import calendar as cal
from cellarhouse.operators import customers as cust
from cellarhouse.operators import products, quality, revenue
from tests.test_silver_rules import orders

D = dt.date


def test_order_metrics_are_per_line(spark):
    df = cust.order_lines(orders(spark, [
        {"order_num": 1, "cust_num": 9, "order_total": Decimal("100.00"), "order_date": D(2024, 1, 1)},
        {"order_num": 1, "cust_num": 9, "order_total": Decimal("100.00"), "order_date": D(2024, 1, 1)},
        {"order_num": None, "cust_num": None, "order_total": Decimal("5.00")},
    ]))
    got = {r.cust_num: r for r in cust.customer_order_metrics(df).collect()}
    assert got[9].cust_total_orders == 1 and got[9].cust_total_spend == Decimal("200.00")
    assert got[9].cust_avg_spend_per_order == Decimal("100.000000") and got[9].order_line_count == 2
    assert got[None].cust_total_orders == 0 and got[None].order_line_count == 1


def test_unpriced_lines_pool_into_a_null_top_product(spark):
    raw = orders(spark, [
        {"order_num": 1, "cust_num": 1, "prod_SKU": "A-1"},
        {"order_num": 2, "cust_num": 1, "prod_SKU": "A-2"},
        {"order_num": 3, "cust_num": 1, "prod_SKU": "P-1", "prod_retail_price": Decimal("5.00")},
        {"order_num": 4, "cust_num": 2, "prod_SKU": "P-1"},
        {"order_num": 5, "cust_num": 2, "prod_SKU": "P-2", "prod_retail_price": Decimal("5.00")},
    ])
    top = {r.cust_num: (r.cust_top_product, r.prod_count)
           for r in cust.customer_top_product(cust.order_lines(raw), products.dim_products(raw)).collect()}
    assert top == {1: (None, 2), 2: ("P-1", 1)}  # tie goes to the smaller key


def test_unpriced_sku_has_no_summary_row(spark):
    raw = orders(spark, [{"order_num": 1, "prod_SKU": "A-1", "order_total": Decimal("1.00")},
                         {"order_num": 2, "prod_SKU": "p-1 ", "prod_retail_price": Decimal("5.00"),
                          "quantity": 2, "order_subtotal": Decimal("10.00")}])
    rows = products.product_summary(cust.order_lines(raw), products.dim_products(raw)).collect()
    assert [(r.prod_SKU, r.total_prod_quantity) for r in rows] == [("P-1", 2)]


@pytest.mark.parametrize("spend,label", [
    ("0.99", "No Spend"), ("1", "Low Value"), ("499", "Low Value"), ("499.50", "No Spend"),
    ("500", "Mid Value"), ("999", "Mid Value"), ("999.50", "No Spend"), ("1000", "High Value"),
    (None, "No Spend"), ("-5", "No Spend")])
def test_ltv_band_edges(spark, spend, label):
    df = spark.createDataFrame([(Decimal(spend) if spend else None,)], "s decimal(22,2)")
    assert df.select(ltv_bucket("s")).first()[0] == label


def test_engagement_boundaries(spark):
    as_of = dt.datetime(2025, 5, 31, 10, 0)
    df = spark.createDataFrame([(D(2025, 3, 1),), (D(2025, 2, 28),), (D(2024, 5, 31),), (None,)], "d date")
    got = [r[0] for r in df.select(engagement_status("d", as_of)).collect()]
    assert got == ["Active", "At Risk", "Dormant", "Dormant"]
    default = spark.createDataFrame([(D(2026, 5, 2),), (D(2026, 5, 1),), (D(2025, 8, 2),), (D(2025, 8, 1),)],
                                    "d date")
    assert [r[0] for r in default.select(engagement_status("d")).collect()] == \
        ["Active", "At Risk", "At Risk", "Dormant"]


def events(spark, rows):
    return spark.createDataFrame(rows, "event_start_date date, event_end_date date, special_event_name string")


def test_dim_date_parts_and_flags(spark):
    ev = events(spark, [(D(2022, 1, 1), D(2022, 1, 2), "New Year Tasting")])
    dd = {r.date_key: r for r in cal.dim_date(spark, ev).collect()}
    assert len(dd) == 3287
    assert (dd[D(2022, 1, 1)].week_num, dd[D(2022, 1, 2)].week_num, dd[D(2024, 12, 31)].week_num) == (1, 2, 53)
    assert (dd[D(2022, 1, 1)].day_of_week_num, dd[D(2022, 1, 2)].day_of_week_num,
            dd[D(2024, 12, 31)].day_of_week_num) == (6, 7, 2)
    assert dd[D(2022, 1, 1)].day_of_week_name == "Saturday" and dd[D(2022, 1, 1)].month_name == "January"
    assert not dd[D(2020, 12, 25)].is_holiday and dd[D(2021, 12, 25)].is_holiday
    assert dd[D(2022, 1, 1)].special_event == "New Year Tasting" == dd[D(2022, 1, 2)].special_event
    assert dd[D(2022, 1, 3)].special_event is None
    assert (dd[D(2022, 1, 1)].season, dd[D(2022, 3, 1)].season, dd[D(2022, 6, 1)].season,
            dd[D(2022, 9, 1)].season) == ("Winter", "Spring", "Summer", "Fall")
    assert dd[D(2022, 1, 1)].is_weekend == "Yes" and dd[D(2022, 1, 3)].is_weekend == "No"


def brute_force_overlaps(rows):
    out = []
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i >= j:
                continue
            if a[0] <= b[1] and b[0] <= a[1]:
                ka, kb = (a[0], a[2], a[1]), (b[0], b[2], b[1])
                first, second = (a, b) if ka <= kb else (b, a)
                out.append((first[0], first[1], first[2], second[0], second[1], second[2]))
    return sorted(out)


def test_overlaps_match_brute_force(spark):
    rows = [(D(2024, 1, 1), D(2024, 1, 5), "A"), (D(2024, 1, 5), D(2024, 1, 6), "B"),
            (D(2024, 1, 1), D(2024, 1, 5), "A"), (D(2024, 1, 3), D(2024, 1, 3), "C"),
            (D(2024, 1, 1), D(2024, 1, 2), "Z"), (D(2024, 2, 1), D(2024, 2, 3), "D"),
            (D(2024, 2, 4), D(2024, 2, 5), "E")]
    got = sorted(tuple(r) for r in cal.calendar_overlaps(events(spark, rows)).collect())
    assert got == brute_force_overlaps(rows)
    with pytest.raises(cal.OverlappingEvents):
        cal.require_no_overlaps(events(spark, rows))
    cal.require_no_overlaps(events(spark, rows[5:]))


def test_event_parsing_quarantines_bad_rows(spark):
    raw = spark.createDataFrame([("9/19/2021", "09/22/2021", "Harvest"), ("13/1/2021", "1/2/2021", "Bad"),
                                 ("5/5/2021", "5/1/2021", "Reversed")],
                                "event_start_date string, event_end_date string, special_event_name string")
    assert [tuple(r) for r in cal.load_event_calendar(raw).collect()] == \
        [(D(2021, 9, 19), D(2021, 9, 22), "Harvest")]
    assert sorted(r.reject_reason for r in cal.rejected_events(raw).collect()) == \
        ["end before start", "unparseable date"]


def test_revenue_window_is_inclusive(spark):
    ledger = spark.createDataFrame(
        [(D(2020, 12, 31), Decimal("1.00"), None), (D(2021, 1, 1), Decimal("2.00"), None),
         (D(2026, 1, 1), Decimal("3.00"), "Retail"), (D(2026, 1, 2), Decimal("4.00"), None),
         (D(2021, 1, 1), Decimal("-1.50"), None)],
        "transaction_date date, transaction_amount decimal(12,2), revenue_type string")
    got = sorted((r.transaction_date, r.total_revenue) for r in revenue.revenue_daily(ledger).collect())
    assert got == [(D(2021, 1, 1), Decimal("0.50")), (D(2026, 1, 1), Decimal("3.00"))]


def test_checks_on_planted_faults(spark):
    ig = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 1), 2), (None, 3), (None, 4), (D(2024, 1, 2), 5)],
                               "instagram_date date, x int")
    dups = [(r.instagram_date, r.row_count) for r in quality.check_unique(ig, "instagram_date").collect()]
    assert sorted(dups, key=str) == sorted([(D(2024, 1, 1), 2), (None, 2)], key=str)
    camp = spark.createDataFrame([("", D(2024, 1, 1)), ("   ", D(2024, 1, 1)), (None, D(2024, 1, 1)),
                                  ("News ", D(1900, 1, 1)), ("News", None)], "email_audience string, send_date date")
    assert quality.check_not_blank(camp, "email_audience", "send_date").count() == 3
    ledger = spark.createDataFrame([("Retail", None), ("Retail", "WD"), (None, None)],
                                   "revenue_type string, retail_revenue_source string")
    assert quality.check_required_when(ledger, F.col("revenue_type") == "Retail",
                                       "retail_revenue_source").count() == 1
