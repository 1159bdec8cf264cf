"""Hand-built rows for every cleaning and classification rule.

All names, e-mails and bank lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cellarhouse.functions.hashing import scale_money
from cellarhouse.operators import customers as cust
from cellarhouse.operators import marketing as mkt
from cellarhouse.operators import products, revenue
from cellarhouse.sources.schemas import BANK_FEED, ORDER_DETAILS

D = dt.date
TS = dt.datetime(2024, 1, 2, 3, 0, 0)


def order_row(**kw):
    base = {f.name: None for f in ORDER_DETAILS.fields}
    base["exported_at"] = TS
    base.update(kw)
    return tuple(base[f.name] for f in ORDER_DETAILS.fields)


def orders(spark, rows):
    return spark.createDataFrame([order_row(**r) for r in rows], ORDER_DETAILS)


def bank(spark, rows):
    full = []
    for r in rows:
        base = {"bank_date": D(2024, 1, 5), "bank_transaction": "CREDIT",
                "bank_transaction_name": None, "bank_memo": None,
                "bank_amount": Decimal("10.00"), "exported_at": TS}
        base.update(r)
        full.append(tuple(base[f.name] for f in BANK_FEED.fields))
    return spark.createDataFrame(full, BANK_FEED)


def test_contact_cleaning_suffixes_and_zip_lengths(spark):
    df = orders(spark, [
        {"order_num": 1, "cust_email": "a@example.com", "cust_zip": 89501},
        {"order_num": 2, "cust_email": "A@EXAMPLE.ORG", "cust_zip": 2134},
        {"order_num": 3, "cust_email": "example.net", "cust_zip": 123456},
        {"order_num": 4, "cust_email": "a@example.io", "cust_zip": -1234},
        {"order_num": 5, "cust_email": "a@xyz", "cust_zip": None},
        {"order_num": 6, "cust_email": "a@example.com ", "cust_zip": 12345},
    ])
    got = {r.order_num: (r.cust_email, r.cust_zip) for r in cust.contact_cleaning(df).collect()}
    assert got == {1: ("a@example.com", 89501), 2: ("A@EXAMPLE.ORG", None),
                   3: ("example.net", None), 4: (None, -1234), 5: (None, None), 6: (None, 12345)}


def test_dim_customers_uses_newest_row_without_filling(spark):
    df = orders(spark, [
        # older row with a valid e-mail, newest row without one
        {"order_num": 10, "cust_num": 1, "order_date": D(2024, 1, 1), "cust_email": "x@y.com",
         "cust_city": "Old Town", "cust_first_name": "Ada"},
        {"order_num": 11, "cust_num": 1, "order_date": D(2024, 1, 1), "cust_email": None,
         "cust_city": "New Town", "cust_first_name": "Ada"},
        {"order_num": 12, "cust_num": 1, "order_date": D(2024, 3, 1), "cust_email": None,
         "cust_city": "Newest", "cust_first_name": "Ada", "cust_birth_date": D(1990, 5, 5),
         "cust_zip": 89501},
        {"order_num": 13, "cust_num": None, "order_date": D(2024, 3, 1)},
    ])
    rows = cust.dim_customers(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.cust_email is None and r.cust_city == "Newest"
    assert r.active_since == D(2024, 1, 1) and r.last_order_date == D(2024, 3, 1)
    assert r.cust_tenure_days == 60
    assert r.cust_status == "1stTimeCustomer"
    assert r.cust_full_name is None  # no last name
    assert r.data_quality_flag == "Complete"  # one name suffices


def test_same_date_tie_goes_to_higher_order_number(spark):
    df = orders(spark, [
        {"order_num": 10, "cust_num": 7, "order_date": D(2024, 2, 2), "cust_city": "A"},
        {"order_num": 11, "cust_num": 7, "order_date": D(2024, 2, 2), "cust_city": "B"},
    ])
    assert cust.customer_latest_rows(df).collect()[0].cust_city == "B"


def test_status_defaults_only_for_named_non_guests(spark):
    df = orders(spark, [
        {"order_num": 1, "cust_num": 1, "cust_first_name": "Ada"},
        {"order_num": 2, "cust_num": 2, "cust_first_name": "Guest"},
        {"order_num": 3, "cust_num": 3, "cust_first_name": "guest "},
        {"order_num": 4, "cust_num": 4, "cust_first_name": None},
        {"order_num": 5, "cust_num": 5, "cust_first_name": "Bo", "cust_status": "VIP"},
    ])
    got = {r.cust_num: r.cust_status for r in cust.dim_customers(df).collect()}
    assert got == {1: "1stTimeCustomer", 2: None, 3: None, 4: None, 5: "VIP"}


def test_single_order_has_zero_tenure(spark):
    df = orders(spark, [{"order_num": 1, "cust_num": 1, "order_date": D(2024, 1, 1)}])
    assert cust.dim_customers(df).collect()[0].cust_tenure_days == 0


def test_product_price_ignores_newer_invalid_prices(spark):
    df = orders(spark, [
        {"order_num": 1, "prod_SKU": "wn-1 ", "order_date": D(2024, 1, 1), "prod_retail_price": Decimal("20.00")},
        {"order_num": 2, "prod_SKU": "WN-1", "order_date": D(2024, 2, 1), "prod_retail_price": Decimal("0.00")},
        {"order_num": 3, "prod_SKU": "WN-1", "order_date": D(2024, 3, 1), "prod_retail_price": None},
        {"order_num": 4, "prod_SKU": "WN-2", "order_date": D(2024, 3, 1), "prod_retail_price": Decimal("0.00")},
    ])
    got = {r.prod_SKU: r.prod_retail_price for r in products.dim_products(df).collect()}
    assert got == {"WN-1": Decimal("20.00")}


def classify(spark, rows):
    return {r.bank_transaction_name: (r.transaction_type, r.revenue_type)
            for r in revenue.transaction_classification(bank(spark, rows)).collect()}


def test_transaction_rules(spark):
    got = classify(spark, [
        {"bank_transaction_name": "Electronic Deposit POS Provider"},
        {"bank_transaction_name": "DEPOSIT"},
        {"bank_transaction_name": "DEPOSIT 123"},
        {"bank_transaction_name": "ZELLE INSTANT PMT FROM A"},
        {"bank_transaction_name": "ZELLE INSTANT PMT FROM CUSTOMER A"},
        {"bank_transaction_name": "ELECTRONIC DEPOSIT VRBO ", "bank_transaction": "debit"},
        {"bank_transaction_name": "ELECTRONIC DEPOSIT SQUARE INC", "bank_transaction": "DEBIT"},
        {"bank_transaction_name": "ELECTRONIC DEPOSIT BANKCARD EVENTBRITE"},
        {"bank_transaction_name": " DEPOSIT"},
        {"bank_transaction_name": "electronic deposit airbnb payments", "bank_transaction": "credit "},
    ])
    assert got["Electronic Deposit POS Provider"] == ("CashInjection", None)
    assert got["DEPOSIT"] == ("CashInjection", None)
    assert got["DEPOSIT 123"] == ("Revenue", None)
    assert got["ZELLE INSTANT PMT FROM A"] == ("Revenue", "Retail")
    assert got["ZELLE INSTANT PMT FROM CUSTOMER A"][0] == "CashInjection"
    assert got["ELECTRONIC DEPOSIT VRBO "] == ("Revenue", "Hospitality")
    assert got["ELECTRONIC DEPOSIT SQUARE INC"] == ("Revenue", None)
    assert got["ELECTRONIC DEPOSIT BANKCARD EVENTBRITE"] == ("Revenue", "Events")
    assert got[" DEPOSIT"] == ("Revenue", None)  # leading spaces count
    assert got["electronic deposit airbnb payments"] == ("Revenue", "Hospitality")


def test_null_amounts_dropped_and_null_names_are_revenue(spark):
    df = bank(spark, [{"bank_transaction_name": "A", "bank_amount": None},
                      {"bank_transaction_name": None},
                      {"bank_transaction_name": "B", "bank_transaction": None}])
    rows = revenue.transaction_classification(df).collect()
    assert sorted((r.bank_transaction_name or "", r.transaction_type) for r in rows) == \
        [("", "Revenue"), ("B", "Revenue")]


def test_channels(spark):
    df = bank(spark, [
        {"bank_transaction_name": "ELECTRONIC DEPOSIT BANKCARD EVENTBRITE"},
        {"bank_transaction_name": "ELECTRONIC DEPOSIT SQUARE INC"},
        {"bank_transaction_name": "ZELLE INSTANT PMT FROM A"},
        {"bank_transaction_name": "ELECTRONIC DEPOSIT VRBO"},
        {"bank_transaction_name": "ELECTRONIC DEPOSIT SQUARE INC", "bank_transaction": "DEBIT"},
        {"bank_transaction_name": "MOBILE CHECK DEPOSIT"},
    ])
    got = {(r.transaction_name, r.bank_transaction): r.retail_revenue_source
           for r in revenue.revenue_ledger(df).collect()}
    assert got == {("ELECTRONIC DEPOSIT BANKCARD EVENTBRITE", "CREDIT"): "WD",
                   ("ELECTRONIC DEPOSIT SQUARE INC", "CREDIT"): "Square",
                   ("ZELLE INSTANT PMT FROM A", "CREDIT"): "Zelle",
                   ("ELECTRONIC DEPOSIT VRBO", "CREDIT"): None,
                   ("ELECTRONIC DEPOSIT SQUARE INC", "DEBIT"): None}


def test_perturbation_factor_and_rounding(spark):
    df = spark.createDataFrame([(Decimal("10.05"), 0), (Decimal("10.05"), 10), (Decimal("10.05"), 200),
                                (Decimal("-866.28"), 25), (None, 5)], "a decimal(12,2), k int")
    got = [r[0] for r in df.select(scale_money("a", F.col("k"))).collect()]
    assert got == [Decimal("10.05"), Decimal("11.06"), Decimal("30.15"), Decimal("-1082.85"), None]


def test_perturbation_is_repeatable_and_bounded(spark):
    df = bank(spark, [{"bank_transaction_name": f"SALE {i}", "bank_amount": Decimal(i)} for i in range(1, 60)])
    ledger = revenue.revenue_ledger(df)
    a = sorted(revenue.perturb_amounts(ledger, "s").collect())
    b = sorted(revenue.perturb_amounts(ledger, "s").collect())
    assert a == b
    assert all(0 <= r.perturb_k <= 200 for r in a)
    assert any(r.perturb_k != a[0].perturb_k for r in a)


def test_social_cleaning(spark):
    fb = spark.createDataFrame([(D(2024, 1, 1), None, 1, 1, 1, 1)],
                               "facebook_date date, facebook_follows int, facebook_interactions int, "
                               "facebook_link_clicks int, facebook_reach int, facebook_visits int")
    ig = spark.createDataFrame([(D(2024, 1, 1), 5, None, 1, 1, 1), (D(2024, 1, 2), 1, 1, 1, 1, 1)],
                               "instagram_date date, instagram_interaction int, instagram_follows int, "
                               "instagram_link_clicks int, instagram_reach int, instagram_visits int")
    assert mkt.facebook_clean(fb).collect()[0].facebook_follows is None
    igc = mkt.instagram_clean(ig)
    assert igc.columns[:3] == ["instagram_date", "instagram_follows", "instagram_interactions"]
    first = [r for r in igc.collect() if r.instagram_date == D(2024, 1, 1)][0]
    assert first.instagram_follows == 0 and first.instagram_interactions == 5
    daily = mkt.social_daily(mkt.facebook_clean(fb), igc).collect()
    assert len(daily) == 1  # the Instagram-only day is absent
    assert daily[0].total_follows is None and daily[0].total_interactions == 6
    assert daily[0].unique_id == 1


def test_campaign_time_rounds_without_moving_the_date(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 59, 59, 700000),), (dt.datetime(2024, 1, 1, 10, 0, 0, 499000),),
         (dt.datetime(2024, 1, 1, 10, 0, 0, 500000),), (None,)], "send_date timestamp_ntz")
    for c in mkt.CAMPAIGN_COLUMNS:
        if c not in ("send_date", "send_time"):
            df = df.withColumn(c, F.lit(None).cast("string" if c in ("unique_id", "email_audience",
                                                                     "send_weekday") else "int"))
    df = df.withColumn("email_title", F.lit("t")).withColumn("email_subject", F.lit("s"))
    got = [(r.send_date, r.send_time) for r in mkt.campaign_clean(df).collect()]
    assert got == [(D(2024, 1, 1), "00:00:00"), (D(2024, 1, 1), "10:00:00"),
                   (D(2024, 1, 1), "10:00:01"), (None, None)]
