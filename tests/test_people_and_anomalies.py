"""Records of one person, days of odd revenue, groups no customer stands out of, and
forecasts of demand.

All customers and bank lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from cellarhouse.functions.text import sku_key
from cellarhouse.operators import anomalies, demand, people, privacy
from cellarhouse.operators import customers as cust
from cellarhouse.plans import jobs
from tests.helpers import data_dir

RECORD = "cust_num bigint, cust_first_name string, cust_last_name string, cust_email string, cust_birth_date date"


def one_edit(a: str, b: str) -> bool:
    """Whether at most one letter was added, dropped or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:] and len(a) == len(b)


def people_by_pairs(rows):
    """The least number of each record's person, found by comparing all pairs."""
    person = {r[0]: r[0] for r in rows}
    clean = lambda t: t.strip().lower()
    def match(a, b):
        usable = all(r[3] and r[3].lower().endswith((".com", ".net", ".org", ".edu")) for r in (a, b))
        if usable and None not in (a[1], b[1]) and clean(a[1]) == clean(b[1]) and clean(a[3]) == clean(b[3]):
            return True
        named = all(x is not None for r in (a, b) for x in (r[1], r[2], r[4]))
        return named and a[4] == b[4] != people.UNKNOWN_BIRTH_DATE and one_edit(*(f"{clean(r[1])} {clean(r[2])}" for r in (a, b)))
    linked = [(a[0], b[0]) for i, a in enumerate(rows) for b in rows[:i] if match(a, b)]
    while True:
        moved = False
        for a, b in linked:
            least = min(person[a], person[b])
            moved |= person[a] != person[b]
            person[a] = person[b] = least
        if not moved:
            return person


def test_same_people_equal_comparing_all_pairs(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("ab") for _ in range(draw.randint(0, 5)))
    born = [dt.date(1980, 1, 1), dt.date(1990, 5, 5), people.UNKNOWN_BIRTH_DATE, None]
    rows = [(n, draw.choice([None, "Ann", " ann", word(), word()]), draw.choice([None, word() + " ", word().upper(), word() + word()]),
             draw.choice([None, "n/a", f"{word()}@x.com", f"{word()}@X.COM"]), draw.choice(born)) for n in range(150)]
    want = people_by_pairs(rows)
    got = people.same_people(spark.createDataFrame(rows, RECORD).repartition(7)).collect()
    assert {r.cust_num: r.person_id for r in got} == want and len(got) == len(rows)
    sizes = Counter(want.values())
    assert max(sizes.values()) > 5 and all(r.person_records == sizes[r.person_id] for r in got)
    assert people.same_people(spark.createDataFrame([], RECORD)).count() == 0


def test_a_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(100)] + [(200, 201)], "a int, b int")
    assert {r.node: r.least for r in people.connected(links).collect()} == {**{n: 0 for n in range(101)}, 200: 200, 201: 200}


def test_missing_and_doubled_days_are_found_and_christmas_is_not(spark):
    start, odd = dt.date(2021, 1, 1), {dt.date(2022, 9, 14): 0, dt.date(2022, 10, 5): 2000}
    rows = []
    for n in range(1000):
        day = start + dt.timedelta(n)
        amount = 5000 if (day.month, day.day) == (12, 25) else odd.get(day, 1000 + 10 * day.weekday() + n * 7 % 11)
        if amount:
            rows += [(day, Decimal(amount) / 2, "Retail")] * 2
    rows.append((dt.date(2022, 9, 14), Decimal(900), None))  # no revenue, as it has no type
    ledger = spark.createDataFrame(rows, "transaction_date date, transaction_amount decimal(12,2), revenue_type string")
    got = {r.revenue_date: r.revenue for r in anomalies.revenue_anomalies(ledger).collect()}
    assert got == odd
    assert anomalies.revenue_anomalies(ledger.limit(0)).count() == 0


def test_every_released_combination_is_shared(spark):
    x = jobs.Exports(spark, data_dir("sf0.01"))
    metrics = cust.customer_order_metrics(x.lines())
    before = None
    for k in (2, 5, 40):
        released = privacy.k_anonymous_customers(x.customers(), metrics, k)
        groups = released.groupBy(*released.columns[:4]).count()
        assert groups.where(F.col("count") < k).isEmpty()
        count = released.count()
        assert count > 0 and (before is None or count <= before)
        before = count


def test_demand_forecast_beats_last_year_and_ignores_later_rows(spark):
    raw = jobs.Exports(spark, data_dir("sf0.1")).order_details
    forecast = demand.product_demand_forecast(raw)
    season = (F.col("order_date") >= "2025-05-01") & (F.col("order_date") < "2025-08-01") & (F.col("exported_at") < "2026-05-01")
    last_year = raw.where(season).groupBy(sku_key("prod_SKU").alias("prod_SKU")).agg(F.sum("quantity").alias("units"))
    error = lambda guess: F.avg(F.abs(guess - F.col("actual_units")))
    ours, naive, products = forecast.join(last_year, "prod_SKU", "left").agg(
        error(F.col("forecast_units")), error(F.coalesce("units", F.lit(0))), F.count(F.lit(1))).first()
    assert products >= 500 and ours < 0.9 * naive
    cutoff = F.lit(demand.FORECAST_CUTOFF)
    known = (F.col("order_date") < cutoff) & (F.col("exported_at") < cutoff.cast("timestamp_ntz"))
    changed = raw.where(known).union(raw.where(~known).withColumn("quantity", F.col("quantity") * 9)).repartition(5)
    of = lambda df: {r.prod_SKU: r.forecast_units for r in df.collect()}
    assert of(demand.product_demand_forecast(changed)) == of(forecast)
    assert demand.product_demand_forecast(raw.limit(0)).count() == 0
