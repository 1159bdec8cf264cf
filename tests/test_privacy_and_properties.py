"""Masking operators and a property test of the classification rules.

All names, e-mails and bank lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cellarhouse.operators import customers as cust
from cellarhouse.operators import privacy, revenue
from cellarhouse.plans import jobs
from tests.helpers import data_dir
from tests.test_silver_rules import bank


def test_pseudonyms_follow_the_salted_digest(spark):
    dim = cust.dim_customers(jobs.Exports(spark, data_dir("sf0.001")).order_details)
    masked = {r.cust_num: r for r in privacy.pseudonymize_customers(dim, "pepper").collect()}
    original = {r.cust_num: r for r in dim.collect()}
    assert set(masked) == set(original)
    for num, r in masked.items():
        h = hashlib.sha256(f"pepper:{num}".encode()).hexdigest()[:12]
        o = original[num]
        assert r.cust_full_name == (None if o.cust_full_name is None else f"Customer {h}")
        assert r.cust_email == (None if o.cust_email is None else f"c{h}@example.invalid")
        assert (r.cust_city, r.cust_zip, r.data_quality_flag) == (o.cust_city, o.cust_zip, o.data_quality_flag)


def test_mask_columns_drops_and_codes(spark):
    x = jobs.Exports(spark, data_dir("sf0.001"))
    out = privacy.mask_columns(orders=x.order_details, ledger=x.ledger(), campaigns=x.email_campaigns)
    assert "email_title" not in out["email_campaigns"].columns
    assert "email_subject" not in out["email_campaigns"].columns
    orders = out["order_details"]
    assert "cust_zip" not in orders.columns
    cities = {r.cust_city for r in orders.select("cust_city").distinct().collect()}
    assert all(c is None or c.startswith("city-") for c in cities)
    # equal labels share a code: one code per folded city name
    raw_cities = x.order_details.select(F.upper(F.rtrim("cust_city")).alias("c")).distinct().count()
    assert len(cities) == raw_cities
    types = {r.revenue_type for r in out["revenue_ledger"].select("revenue_type").distinct().collect()}
    assert all(t is None or t.startswith("type-") for t in types)
    # The public naming rules can't tell the type from what is left.
    shared = out["revenue_ledger"].withColumnsRenamed({"transaction_date": "bank_date", "transaction_name": "bank_transaction_name", "transaction_amount": "bank_amount"})
    again = revenue.transaction_classification(shared.drop("transaction_type", "revenue_type"))
    assert x.ledger().where("revenue_type is not null").count() > 0 and again.where("revenue_type is not null").count() == 0


def test_randomized_metrics_stay_in_bounds(spark):
    x = jobs.Exports(spark, data_dir("sf0.001"))
    raw = x.order_details
    out = privacy.randomize_metrics(orders=raw, facebook=x.facebook_daily, seed="s")
    orders = out["order_details"]
    assert orders.count() == raw.count()
    a = raw.groupBy().agg(F.sum(F.abs("quantity"))).first()[0]
    b = orders.groupBy().agg(F.sum(F.abs("quantity"))).first()[0]
    assert 0.75 * a <= b <= 1.3 * a + raw.count()
    signs = orders.select(F.signum("quantity").alias("s")).groupBy("s").count().collect()
    raw_signs = raw.select(F.signum("quantity").alias("s")).groupBy("s").count().collect()
    assert sorted(map(tuple, signs), key=str) == sorted(map(tuple, raw_signs), key=str)
    line = ["order_num", "cust_num", "prod_SKU", "exported_at"]
    once = raw.where("quantity != 0").groupBy(*line).agg(F.count("*").alias("n"), F.first("quantity").alias("before")).where("n = 1").dropna()
    changed = once.join(orders.select(*line, "quantity"), line).agg(F.avg((F.col("quantity") != F.col("before")).cast("int"))).first()[0]
    assert changed > 0.6
    pool = {tuple(r) for r in raw.select("cust_city", "cust_state", "cust_zip").distinct().collect()}
    drawn = {tuple(r) for r in orders.where(F.col("cust_num").isNotNull())
             .select("cust_city", "cust_state", "cust_zip").distinct().collect()}
    assert drawn <= pool
    # Nobody keeps their place: match rows by what stays the same.
    same = ["order_num", "cust_num", "prod_SKU", "exported_at"]
    unique = raw.groupBy(*same).count().where("count = 1").drop("count").dropna()
    place = F.struct("cust_city", "cust_state", "cust_zip")
    moved = (raw.join(unique, same).select(*same, place.alias("old"))
             .join(orders.select(*same, place.alias("new")), same))
    assert moved.count() > 0 and moved.where(F.col("old").eqNullSafe(F.col("new"))).count() == 0
    again = privacy.randomize_metrics(orders=raw, seed="s")["order_details"]
    assert orders.exceptAll(again).count() == 0
    once = x.facebook_daily.groupBy("facebook_date").count().where("count = 1").select("facebook_date")
    fb = out["facebook_daily"].join(once, "facebook_date").join(x.facebook_daily.select(
        "facebook_date", F.col("facebook_reach").alias("r0")), "facebook_date")
    bad = fb.where(F.col("r0").isNotNull() & ((F.col("facebook_reach") < F.floor(F.col("r0") * 0.8))
                                               | (F.col("facebook_reach") > F.ceil(F.col("r0") * 1.2))))
    assert bad.count() == 0


# Plain statement of the classification rules, used as the brute-force check.
INJECTION_NAMES = {"MOBILE CHECK DEPOSIT", "DEPOSIT", "REAL TIME PAYMENT CREDIT",
                   "ELECTRONIC DEPOSIT CASHAPP", "ELECTRONIC DEPOSIT CASH APP",
                   "ELECTRONIC DEPOSIT JPMORGAN CHASE", "ELECTRONIC DEPOSIT POS PROVIDER",
                   "ELECTRONIC DEPOSIT VENMO"}
INJECTION_PARTS = ["ZELLE INSTANT PMT FROM CUSTOMER", "ZELLE STANDARD PMT FROM",
                   "REAL TIME PAYMENT FROM CUSTOMER", "INTERNET BANKING TRANSFER DEPOSIT",
                   "MOBILE BANKING TRANSFER DEPOSIT", "LOAN/LINE DEPOSIT", "CASH REWARDS REDEMPTION"]


def expected(kind, name):
    credit = kind is not None and kind.rstrip(" ").upper() == "CREDIT"
    if name is None:
        return "Revenue", None, None
    n = name.upper()
    t = n.rstrip(" ")
    injection = credit and (t in INJECTION_NAMES or any(p in n for p in INJECTION_PARTS))
    kind_label = "CashInjection" if injection else "Revenue"
    if t in ("ELECTRONIC DEPOSIT AIRBNB PAYMENTS", "ELECTRONIC DEPOSIT VRBO"):
        rtype = "Hospitality"
    elif "EVENTBRITE" in n or t == "ELECTRONIC DEPOSIT WWW.WINERYSITE":
        rtype = "Events"
    elif credit and ("ELECTRONIC DEPOSIT BANKCARD" in n or "ELECTRONIC DEPOSIT SQUARE INC" in n
                     or ("ZELLE INSTANT PMT" in n and "ZELLE INSTANT PMT FROM CUSTOMER" not in n)):
        rtype = "Retail"
    else:
        rtype = None
    channel = None
    if rtype is not None and rtype != "Hospitality":
        if "ELECTRONIC DEPOSIT BANKCARD" in n:
            channel = "WD"
        elif "ELECTRONIC DEPOSIT SQUARE INC" in n:
            channel = "Square"
        elif "ZELLE INSTANT PMT" in n:
            channel = "Zelle"
    return kind_label, rtype, channel


def test_classification_matches_plain_rules_on_random_names(spark):
    rng = random.Random(7)
    pieces = ["ELECTRONIC DEPOSIT", "AIRBNB PAYMENTS", "VRBO", "BANKCARD", "SQUARE INC", "EVENTBRITE",
              "ZELLE INSTANT PMT", "FROM CUSTOMER", "ZELLE STANDARD PMT FROM", "DEPOSIT", "WWW.WINERYSITE",
              "CASH APP", "VENMO", "REFUND", "x", " ", "pos purchase", "Electronic Deposit Vrbo"]
    kinds = ["CREDIT", "credit ", "DEBIT", "Credit", None, " CREDIT"]
    rows = []
    for i in range(400):
        name = " ".join(rng.choice(pieces) for _ in range(rng.randint(1, 4)))
        if rng.random() < 0.2:
            name = rng.choice(list(INJECTION_NAMES) + ["ELECTRONIC DEPOSIT VRBO  ",
                                                       "ELECTRONIC DEPOSIT WWW.WINERYSITE"])
        if rng.random() < 0.05:
            name = None
        rows.append({"bank_transaction_name": name, "bank_transaction": rng.choice(kinds),
                     "bank_amount": Decimal(i + 1), "bank_date": dt.date(2024, 1, 1)})
    df = bank(spark, rows)
    got = {int(r.bank_amount): (r.transaction_type, r.revenue_type)
           for r in revenue.transaction_classification(df).collect()}
    ledger = {int(r.transaction_amount): r.retail_revenue_source
              for r in revenue.revenue_ledger(df).collect()}
    for r in rows:
        kind_label, rtype, channel = expected(r["bank_transaction"], r["bank_transaction_name"])
        i = int(r["bank_amount"])
        assert got[i] == (kind_label, rtype), r
        if kind_label == "Revenue":
            assert ledger[i] == channel, r
        else:
            assert i not in ledger
