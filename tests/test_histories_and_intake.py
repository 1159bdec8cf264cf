"""CSV intake, customer versions, product pairs, repurchase scores and the cash statement.

All rows written here are made up for the tests; some are broken on purpose.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from cellarhouse.operators import customers as cust
from cellarhouse.operators import products, revenue
from cellarhouse.plans import jobs
from cellarhouse.sources.schemas import SCHEMAS
from cellarhouse.streaming import streams
from tests.helpers import data_dir

BANK = SCHEMAS["bank_feed"]


def bank_file(path: str, *lines: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(BANK.fieldNames()) + "\n" + "".join(line + "\n" for line in lines))


def test_csv_intake_keeps_text_and_sets_broken_lines_aside(spark, scratch):
    stamp = "2024-05-01 02:00:00.123456"
    files = {
        "b.csv": [f'2024-05-02,CREDIT,"A ""quoted"", name","two\nlines",10.50,{stamp}', f'someday,DEBIT,x,y,-1.00,{stamp}', f'2024-05-02,DEBIT,{"n" * 151},m,-2.00,{stamp}'],
        "a.csv": [f'2024-05-01,CREDIT,"",,1.00,{stamp}', f'2024-05-01,CREDIT, outer ,back\\slash,2.00,{stamp}', f'2024-05-01,CREDIT,n,m,1.005,{stamp}', f'2024-05-01,CREDIT,n,m'],
        "c.csv": [f'2024-05-03,DEBIT,last,m,-3.00,{stamp}'],
    }
    results = []
    for order in (["a.csv", "b.csv", "c.csv"], ["c.csv", "b.csv", "a.csv"]):
        root = os.path.join(scratch, order[0])
        os.makedirs(f"{root}/in")
        for name in order:  # each call is a restart with one more file
            bank_file(f"{root}/in/{name}", *files[name])
            got = streams.csv_intake(spark, f"{root}/in", "bank_feed", root)
        again = streams.csv_intake(spark, f"{root}/in", "bank_feed", root)
        assert again.count() == got.count() and got.schema.simpleString() == BANK.simpleString()
        rejects = {(r.source_file.rpartition("/")[2], r.reject_reason) for r in streams.csv_rejects(spark, "bank_feed", root).collect()}
        assert rejects == {("a.csv", "unparseable row"), ("b.csv", "unparseable row"), ("b.csv", "bank_transaction_name longer than 150 characters")}
        results.append(sorted((str(r.bank_date), r.bank_transaction_name, r.bank_memo, str(r.bank_amount)) for r in got.collect()))
        assert {r.exported_at for r in got.collect()} == {dt.datetime(2024, 5, 1, 2, 0, 0, 123456)}
    assert results[0] == results[1] == [
        ("2024-05-01", "", None, "1.00"), ("2024-05-01", " outer ", "back\\slash", "2.00"),
        ("2024-05-02", 'A "quoted", name', "two\nlines", "10.50"), ("2024-05-03", "last", "m", "-3.00")]


def orders(spark, rows):
    """Order lines with the given columns; all others are null."""
    names = rows[0].keys()
    given = spark.createDataFrame([tuple(r[n] for n in names) for r in rows],
                                  ", ".join(f"{n} {SCHEMAS['order_details'][n].dataType.simpleString()}" for n in names))
    return given.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["order_details"].fields])


def test_customer_versions_follow_changes_and_returns(spark):
    day = lambda n: dt.datetime(2024, 1, n, 2)
    row = lambda n, city, status="VIP", order=1: {"cust_num": 7, "order_num": order, "order_date": dt.date(2024, 1, 1), "exported_at": day(n), "cust_city": city, "cust_status": status}
    rows = [row(1, "Reno"), row(2, "Reno"), row(3, "Elko"), row(3, "Ely", order=0), row(4, None), row(5, None), row(6, "Reno"), row(7, "reno")]
    want = [(1, "Reno", day(1), day(3), False), (2, "Elko", day(3), day(4), False), (3, None, day(4), day(6), False),
            (4, "Reno", day(6), day(7), False), (5, "reno", day(7), None, True)]
    for arrived in (rows, rows[::-1] + rows[:3]):
        got = cust.customer_history(orders(spark, arrived)).orderBy("version").collect()
        assert [(r.version, r.cust_city, r.valid_from, r.valid_to, r.is_current) for r in got] == want


def test_offers_shuffle_companions_as_lists(spark):
    # Made-up sales: everyone who buys P1 buys P2, and customer 9 has P1 only.
    rows = [{"order_num": n, "cust_num": n, "prod_SKU": p, "quantity": 1} for n in (1, 2, 3) for p in ("P1", "P2")]
    rows += [{"order_num": 9, "cust_num": 9, "prod_SKU": "P1", "quantity": 1}, {"order_num": 5, "cust_num": 5, "prod_SKU": "P5", "quantity": 1}]
    offers = products.next_product_offers(orders(spark, rows))
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate inline") < plan.index("Exchange ")
    assert [tuple(r) for r in offers.collect()] == [(9, 1, "P2", 3)]


def test_csv_intake_writes_a_file_without_sorting_it(spark, scratch, monkeypatch):
    spark.sql(f"CREATE TABLE intake_probe (id BIGINT, odd BOOLEAN) USING parquet PARTITIONED BY (odd) LOCATION '{scratch}/probe'")
    write = lambda: spark.sql("EXPLAIN INSERT INTO intake_probe SELECT id, id % 2 = 1 FROM range(9)").first()[0]
    plans, run = [], streams._run
    monkeypatch.setattr(streams, "_run", lambda query: (plans.append(write()), run(query)))
    os.makedirs(f"{scratch}/in")
    streams.csv_intake(spark, f"{scratch}/in", "bank_feed", f"{scratch}/out")
    assert "Sort" in write() and len(plans) == 1 and "Sort" not in plans[0]
    spark.sql("DROP TABLE intake_probe")


def test_pairs_of_a_very_large_order_equal_brute_force(spark):
    baskets = {1: [f"P{i:03}" for i in range(130)], 2: ["P001", "P002"], 3: ["P002", "P200"], 4: ["P300"]}
    rows = [{"order_num": o, "prod_SKU": p, "quantity": 1} for o, ps in baskets.items() for p in ps]
    rows += [{"order_num": 2, "prod_SKU": "p001 ", "quantity": 3}, {"order_num": 4, "prod_SKU": "P001", "quantity": -1}, {"order_num": None, "prod_SKU": "P300", "quantity": 1}]
    together = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    sold = Counter(p for ps in baskets.values() for p in ps)
    for block in (7, 50, 1000):
        got = products.products_bought_together(orders(spark, rows), block).collect()
        assert {(r.product_a, r.product_b): r.orders_together for r in got} == together and len(got) == len(together)
        assert all(math.isclose(r.lift, r.orders_together * 4 / (sold[r.product_a] * sold[r.product_b])) for r in got)


def test_repurchase_scores_beat_the_hindsight_share_and_ignore_later_rows(spark):
    raw = jobs.Exports(spark, data_dir("sf0.01")).order_details
    scores = {r.cust_num: r for r in cust.repurchase_scores(raw).collect()}
    assert len(scores) >= 1000 and all(0 < r.order_probability < 1 for r in scores.values())
    share = sum(r.ordered_again for r in scores.values()) / len(scores)
    loss = lambda p, hit: -math.log(p if hit else 1 - p)
    assert sum(loss(r.order_probability, r.ordered_again) - loss(share, r.ordered_again) for r in scores.values()) < 0
    cutoff = F.lit(cust.SCORE_CUTOFF)
    known = raw.where((F.col("order_date") < cutoff) & (F.col("exported_at") < cutoff.cast("timestamp_ntz")))
    late = raw.where(F.col("order_date") >= cutoff).withColumn("cust_num", F.col("cust_num") + 1)
    changed = {r.cust_num: r.order_probability for r in cust.repurchase_scores(known.union(late).repartition(5)).collect()}
    assert changed == {k: r.order_probability for k, r in scores.items()}
    assert cust.repurchase_scores(raw.limit(0)).count() == 0


def test_cash_statement_adds_up_and_has_no_gaps(spark):
    bank = jobs.Exports(spark, data_dir("sf0.001")).bank_feed
    thin = bank.where(F.month("bank_date").isin(1, 2, 7))
    rows = revenue.monthly_cash_statement(thin.union(thin)).orderBy("month_start").collect()
    assert [r.month_start for r in rows] == [dt.date(y, m, 1) for y in range(2019, 2027) for m in range(1, 13) if (2019, 7) <= (y, m) <= (2026, 7)]
    running = 0
    for r in rows:
        running += r.net_change
        assert r.credit_revenue + r.cash_injections + r.debits + r.unknown_kind == r.net_change and r.running_change == running
        assert r.month_start.month in (1, 2, 7) or r.net_change == 0
    assert revenue.monthly_cash_statement(bank.limit(0)).count() == 0
