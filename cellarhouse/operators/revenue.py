"""Bank-feed classification, the revenue ledger and the revenue marts.

Classification is a per-row projection with no shuffle. Marts aggregate the
ledger by day or period first; calendar and event lookups then join those
small daily totals, never the raw ledger lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarhouse.functions.calendar import period_start
from cellarhouse.functions.hashing import bounded_draw, hash_text, scale_money
from cellarhouse.functions.rules import (REVENUE_TYPE_RULES, SALES_CHANNEL_RULES,
                                         TRANSACTION_TYPE_RULES, RuleSet, compile_rules,
                                         is_credit)
from cellarhouse.functions.text import fold
from cellarhouse.operators.calendar import DIM_DATE_SQL

REPORT_START = dt.date(2021, 1, 1)
REPORT_END = dt.date(2026, 1, 1)

LEDGER_COLUMNS = ["transaction_date", "bank_transaction", "transaction_name",
                  "transaction_amount", "transaction_type", "revenue_type",
                  "retail_revenue_source"]


def transaction_classification(bank: DataFrame,
                               type_rules: RuleSet = TRANSACTION_TYPE_RULES,
                               revenue_rules: RuleSet = REVENUE_TYPE_RULES) -> DataFrame:
    """Label each bank line with a non-null amount as 'Revenue' or
    'CashInjection' and give it a revenue type by the ordered name rules.

    Debits and unmatched credits stay 'Revenue', mostly with a null type.
    """
    name = F.col("bank_transaction_name")
    guards = {"credit": is_credit("bank_transaction")}
    return (bank.where(F.col("bank_amount").isNotNull())
            .select("bank_date", "bank_transaction", "bank_transaction_name", "bank_amount",
                    compile_rules(type_rules, name, guards).alias("transaction_type"),
                    compile_rules(revenue_rules, name, guards).alias("revenue_type")))


def attribute_channel(classified: DataFrame, rules: RuleSet = SALES_CHANNEL_RULES,
                      name_col: str = "transaction_name") -> DataFrame:
    """Sales channel for revenue with a non-null type other than lodging."""
    typed = (F.col("transaction_type") == "Revenue") & F.col("revenue_type").isNotNull() \
        & (F.col("revenue_type") != "Hospitality")
    return classified.withColumn("retail_revenue_source",
                                 compile_rules(rules, F.col(name_col), {"typed": typed}))


def revenue_ledger(bank: DataFrame, type_rules: RuleSet = TRANSACTION_TYPE_RULES,
                   revenue_rules: RuleSet = REVENUE_TYPE_RULES,
                   channel_rules: RuleSet = SALES_CHANNEL_RULES) -> DataFrame:
    """Silver revenue: classified bank lines minus cash injections, memo
    dropped, with the retail sales channel attributed. Amounts are unchanged."""
    classified = transaction_classification(bank, type_rules, revenue_rules)
    ledger = (classified.where(F.col("transaction_type") == "Revenue")
              .select(F.col("bank_date").alias("transaction_date"), "bank_transaction",
                      F.col("bank_transaction_name").alias("transaction_name"),
                      F.col("bank_amount").alias("transaction_amount"),
                      "transaction_type", "revenue_type"))
    return attribute_channel(ledger, channel_rules).select(*LEDGER_COLUMNS)


def perturb_amounts(ledger: DataFrame, seed: str = "0", spread: int = 201) -> DataFrame:
    """Anonymise amounts by a repeatable factor 1 + k/100, k in 0..spread-1.

    k comes from the MD5 of the seed and the row's own fields, since bank
    lines carry no id: equal rows get equal factors and the same seed always
    gives the same output.
    """
    text = hash_text(F.lit(seed), F.date_format("transaction_date", "yyyy-MM-dd"),
                     F.col("bank_transaction"), F.col("transaction_name"),
                     F.col("transaction_amount").cast("string"))
    k = bounded_draw(text, spread)
    return ledger.select(*[c for c in LEDGER_COLUMNS if c != "transaction_amount"],
                         scale_money("transaction_amount", k).alias("transaction_amount"),
                         k.alias("perturb_k")).select(*LEDGER_COLUMNS, "perturb_k")


def revenue_daily(ledger: DataFrame, start: dt.date = REPORT_START,
                  end: dt.date = REPORT_END) -> DataFrame:
    """Daily revenue by revenue type within the reporting window (inclusive)."""
    window = F.col("transaction_date").between(F.lit(start), F.lit(end))
    return (ledger.where(window)
            .groupBy("transaction_date", "revenue_type")
            .agg(F.sum("transaction_amount").alias("total_revenue")))


def revenue_trend(ledger: DataFrame, grains=("month", "quarter")) -> DataFrame:
    """Revenue and line counts per period, revenue type and channel.

    The ledger is aggregated once by month; coarser grains roll up from those
    monthly totals instead of rescanning the ledger.
    """
    keys = ["revenue_type", "retail_revenue_source"]
    monthly = (ledger.groupBy(period_start("transaction_date", "month").alias("period_start"), *keys)
               .agg(F.sum("transaction_amount").alias("total_revenue"),
                    F.count(F.lit(1)).alias("transaction_count")))
    out = None
    for grain in grains:
        if grain == "month":
            part = monthly.withColumn("grain", F.lit("month"))
        else:
            part = (monthly.groupBy(period_start("period_start", grain).alias("period_start"), *keys)
                    .agg(F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
                         F.sum("transaction_count").alias("transaction_count"))
                    .withColumn("grain", F.lit(grain)))
        part = part.select("grain", "period_start", *keys, "total_revenue", "transaction_count")
        out = part if out is None else out.unionByName(part)
    return out


def monthly_revenue_by_type(ledger: DataFrame) -> DataFrame:
    """Ledger totals per month and revenue type (a null type is its own group)."""
    return (ledger.groupBy(period_start("transaction_date", "month").alias("period_start"),
                           "revenue_type")
            .agg(F.sum("transaction_amount").alias("total_revenue")))


def revenue_year_over_year(ledger: DataFrame) -> DataFrame:
    """Monthly revenue by type against the same month a year earlier.

    Each monthly total counts for its own month and, as the prior one, for the
    month a year later; a missing month gives a null prior, never an older month.
    """
    total = F.col("total_revenue")
    own = F.struct("period_start", total.alias("total"), F.lit(None).alias("prior"), F.lit(True).alias("current"))
    later = F.struct(F.add_months("period_start", 12).alias("period_start"), F.lit(None).alias("total"),
                     total.alias("prior"), F.lit(False).alias("current"))
    both = (monthly_revenue_by_type(ledger).select("revenue_type", F.explode(F.array(own, later)).alias("m"))
            .groupBy(F.col("m.period_start").alias("period_start"), "revenue_type")
            .agg(F.max("m.total").alias("total_revenue"), F.max("m.prior").alias("prior_revenue"),
                 F.max("m.current").alias("_current"))
            .where("_current"))
    change = F.when(F.col("prior_revenue") != 0,
                    (F.col("total_revenue") - F.col("prior_revenue")).cast("double")
                    / F.col("prior_revenue").cast("double"))
    return both.select("period_start", "revenue_type", "total_revenue", "prior_revenue",
                       change.alias("yoy_change"))


def lifetime_sales(ledger: DataFrame) -> DataFrame:
    """All-time revenue and share by type and channel, with type subtotals and
    a grand total (a rollup; grouping ids tell subtotal rows from null groups)."""
    rolled = (ledger.rollup("revenue_type", "retail_revenue_source")
              .agg(F.sum("transaction_amount").alias("total_revenue"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "type")
             .otherwise("all"))
    # The rollup output has one row per (type, channel) pair, so a window over
    # it to find the grand total is tiny.
    grand = F.max(F.when(F.col("_gid") == 3, F.col("total_revenue"))).over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total_revenue").cast("double") / grand.cast("double"))
    return rolled.select(level.alias("level"), "revenue_type", "retail_revenue_source",
                         "total_revenue", share.alias("revenue_share"))


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Ledger rows and revenue per transaction date."""
    return (ledger.groupBy("transaction_date")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("transaction_amount").alias("total_revenue")))


def event_days(events: DataFrame) -> DataFrame:
    """One row per (event occurrence, day it covers)."""
    return events.select("special_event_name", "event_start_date", "event_end_date",
                         F.explode(F.sequence("event_start_date", "event_end_date")).alias("day"))


def event_revenue(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue during each event occurrence, in total and per event day.

    The interval test becomes an equi-join of event days with daily totals.
    Events without revenue still appear with zero.
    """
    days = event_days(events)
    daily = daily_totals(ledger)
    joined = days.join(daily, days.day == daily.transaction_date, "left")
    out = (joined.groupBy("special_event_name", "event_start_date", "event_end_date")
           .agg(F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count"),
                F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue")))
    n_days = (F.datediff("event_end_date", "event_start_date") + 1).cast("int")
    return out.select("special_event_name", "event_start_date", "event_end_date",
                      n_days.alias("event_days"), "transaction_count", "total_revenue",
                      (F.col("total_revenue").cast("double") / n_days).alias("revenue_per_day"))


BASELINE_DAYS = 28


def event_uplift(ledger: DataFrame, events: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Revenue per event day against revenue per day over the ``baseline_days``
    days before the event (four whole weeks by default, so every weekday
    counts equally), with the relative uplift.

    Event days and baseline days are both exploded to dates and equi-joined
    with daily totals; days without revenue count as zero.
    """
    daily = daily_totals(ledger).select(F.col("transaction_date").alias("day"), "total_revenue")
    keys = ["special_event_name", "event_start_date", "event_end_date"]
    span = events.select(*keys,
                         F.explode(F.sequence("event_start_date", "event_end_date")).alias("day"),
                         F.lit(True).alias("in_event"))
    before = events.select(*keys,
                           F.explode(F.sequence(F.date_sub("event_start_date", baseline_days),
                                                F.date_sub("event_start_date", 1))).alias("day"),
                           F.lit(False).alias("in_event"))
    days = span.unionByName(before).join(daily, "day", "left")
    sums = days.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("in_event"), F.col("total_revenue"))), F.lit(0)).alias("event_revenue"),
        F.coalesce(F.sum(F.when(~F.col("in_event"), F.col("total_revenue"))), F.lit(0)).alias("baseline_revenue"))
    n_days = F.datediff("event_end_date", "event_start_date") + 1
    per_day = F.col("event_revenue").cast("double") / n_days
    base_per_day = F.col("baseline_revenue").cast("double") / F.lit(baseline_days)
    return sums.select(*keys, per_day.alias("event_revenue_per_day"),
                       base_per_day.alias("baseline_revenue_per_day"),
                       F.when(base_per_day != 0, per_day / base_per_day - 1).alias("uplift"))


def revenue_by_calendar(ledger: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue by season, weekday and whether a special event was running."""
    daily = daily_totals(ledger)
    cal = dim_date.select(F.col("date_key").alias("transaction_date"), "season", "day_of_week_num",
                          "day_of_week_name", F.col("special_event").isNotNull().alias("in_event"))
    return (daily.join(cal, "transaction_date", "inner")
            .groupBy("season", "day_of_week_num", "day_of_week_name", "in_event")
            .agg(F.sum("transaction_count").cast("bigint").alias("transaction_count"),
                 F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue")))


def order_bank_reconciliation(lines: DataFrame, ledger: DataFrame, channel: str = "WD") -> DataFrame:
    """Daily till sales against the card processor's bank deposits.

    Both sides are stacked and summed in one aggregation (no full outer join);
    a side with no rows on a day counts 0.00.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    orders = (lines.where(F.col("order_date").isNotNull())
              .select(F.col("order_date").alias("activity_date"),
                      F.col("order_total").alias("o"), zero.alias("b")))
    bank = (ledger.where(F.col("retail_revenue_source") == channel)
            .select(F.col("transaction_date").alias("activity_date"),
                    zero.alias("o"), F.col("transaction_amount").alias("b")))
    sums = (orders.unionByName(bank).groupBy("activity_date")
            .agg(F.coalesce(F.sum("o"), F.lit(0)).cast("decimal(22,2)").alias("order_revenue"),
                 F.coalesce(F.sum("b"), F.lit(0)).cast("decimal(22,2)").alias("bank_wd_revenue")))
    return sums.withColumn("difference",
                           (F.col("order_revenue") - F.col("bank_wd_revenue")).cast("decimal(23,2)"))


BANK_LINE = ["bank_date", "bank_transaction", "bank_transaction_name", "bank_memo", "bank_amount"]


def distinct_bank_lines(bank: DataFrame) -> DataFrame:
    """One copy of every bank line, however often it was downloaded. Lines are the
    same if all fields but the download time are; nulls equal nulls."""
    return bank.select(*BANK_LINE).distinct()


def monthly_cash_statement(bank: DataFrame) -> DataFrame:
    """What moved the bank balance in each month, and the running total.

    Copies of a line count once. Each line belongs to one of four parts, so these add
    up to ``net_change``. Months without lines are there with zeros. Only the monthly
    sums, a few rows a year, are numbered in one task.
    """
    lines = transaction_classification(distinct_bank_lines(bank))
    kind, amount = fold("bank_transaction"), F.col("bank_amount")
    injected = F.col("transaction_type") == "CashInjection"
    credit, debit = F.coalesce(kind == "CREDIT", F.lit(False)), F.coalesce(kind == "DEBIT", F.lit(False))
    parts = {"credit_revenue": credit & ~injected, "cash_injections": injected, "debits": debit, "unknown_kind": ~credit & ~debit}
    none = F.lit(0).cast("decimal(22,2)")
    sums = (lines.groupBy(F.trunc("bank_date", "month").alias("month_start"))
            .agg(*[F.coalesce(F.sum(F.when(test, amount)), none).alias(part) for part, test in parts.items()], F.sum(amount).alias("net_change")))
    in_time = Window.orderBy("month_start")
    after = F.coalesce(F.lead("month_start").over(in_time), F.add_months("month_start", 1))
    gap = F.explode(F.sequence("month_start", F.add_months("after", -1), F.expr("interval 1 month"))).alias("month")
    filled = sums.withColumn("after", after).select("*", gap)
    there = F.col("month") == F.col("month_start")
    whole = filled.select(F.col("month").alias("month_start"), *[F.when(there, F.col(c)).otherwise(none).cast("decimal(22,2)").alias(c) for c in [*parts, "net_change"]])
    return whole.withColumn("running_change", F.sum("net_change").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

TRANSACTION_CLASSIFICATION_SQL = """
WITH b AS (
  SELECT *, upper(bank_transaction_name) AS n, rtrim(upper(bank_transaction_name)) AS nt,
         upper(rtrim(bank_transaction)) = 'CREDIT' AS credit
  FROM bank_feed WHERE bank_amount IS NOT NULL)
SELECT bank_date, bank_transaction, bank_transaction_name, bank_amount,
  CASE WHEN credit AND (nt IN ('MOBILE CHECK DEPOSIT', 'DEPOSIT', 'REAL TIME PAYMENT CREDIT',
                               'ELECTRONIC DEPOSIT CASHAPP', 'ELECTRONIC DEPOSIT CASH APP',
                               'ELECTRONIC DEPOSIT JPMORGAN CHASE', 'ELECTRONIC DEPOSIT POS PROVIDER',
                               'ELECTRONIC DEPOSIT VENMO')
                        OR contains(n, 'ZELLE INSTANT PMT FROM CUSTOMER')
                        OR contains(n, 'ZELLE STANDARD PMT FROM')
                        OR contains(n, 'REAL TIME PAYMENT FROM CUSTOMER')
                        OR contains(n, 'INTERNET BANKING TRANSFER DEPOSIT')
                        OR contains(n, 'MOBILE BANKING TRANSFER DEPOSIT')
                        OR contains(n, 'LOAN/LINE DEPOSIT')
                        OR contains(n, 'CASH REWARDS REDEMPTION'))
       THEN 'CashInjection' ELSE 'Revenue' END AS transaction_type,
  CASE WHEN nt IN ('ELECTRONIC DEPOSIT AIRBNB PAYMENTS', 'ELECTRONIC DEPOSIT VRBO') THEN 'Hospitality'
       WHEN contains(n, 'EVENTBRITE') OR nt = 'ELECTRONIC DEPOSIT WWW.WINERYSITE' THEN 'Events'
       WHEN credit AND (contains(n, 'ELECTRONIC DEPOSIT BANKCARD')
                        OR contains(n, 'ELECTRONIC DEPOSIT SQUARE INC')
                        OR (contains(n, 'ZELLE INSTANT PMT')
                            AND NOT contains(n, 'ZELLE INSTANT PMT FROM CUSTOMER')))
       THEN 'Retail' END AS revenue_type
FROM b
"""

REVENUE_LEDGER_SQL = f"""
WITH c AS ({TRANSACTION_CLASSIFICATION_SQL})
SELECT bank_date AS transaction_date, bank_transaction,
       bank_transaction_name AS transaction_name, bank_amount AS transaction_amount,
       transaction_type, revenue_type,
       CASE WHEN revenue_type IS NOT NULL AND revenue_type <> 'Hospitality' THEN
         CASE WHEN contains(upper(bank_transaction_name), 'ELECTRONIC DEPOSIT BANKCARD') THEN 'WD'
              WHEN contains(upper(bank_transaction_name), 'ELECTRONIC DEPOSIT SQUARE INC') THEN 'Square'
              WHEN contains(upper(bank_transaction_name), 'ZELLE INSTANT PMT') THEN 'Zelle' END
       END AS retail_revenue_source
FROM c WHERE transaction_type = 'Revenue'
"""

AMOUNT_PERTURBATION_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL}),
h AS (
  SELECT *, CAST(('0x' || substr(md5(concat_ws('|', '0',
                coalesce(strftime(transaction_date, '%Y-%m-%d'), ''),
                coalesce(bank_transaction, ''), coalesce(transaction_name, ''),
                coalesce(CAST(transaction_amount AS VARCHAR), ''))), 1, 8)) AS BIGINT) % 201 AS k
  FROM l)
SELECT transaction_date, bank_transaction, transaction_name,
       CAST(CAST(round(transaction_amount * (100 + k), 0) AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2))
           AS transaction_amount,
       transaction_type, revenue_type, retail_revenue_source, CAST(k AS INTEGER) AS perturb_k
FROM h
"""

REVENUE_DAILY_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL})
SELECT transaction_date, revenue_type, CAST(sum(transaction_amount) AS DECIMAL(22,2)) AS total_revenue
FROM l WHERE transaction_date BETWEEN DATE '2021-01-01' AND DATE '2026-01-01'
GROUP BY transaction_date, revenue_type
"""

REVENUE_TREND_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL})
SELECT 'month' AS grain, CAST(date_trunc('month', transaction_date) AS DATE) AS period_start,
       revenue_type, retail_revenue_source,
       CAST(sum(transaction_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS transaction_count
FROM l GROUP BY 2, 3, 4
UNION ALL
SELECT 'quarter', CAST(date_trunc('quarter', transaction_date) AS DATE), revenue_type,
       retail_revenue_source, CAST(sum(transaction_amount) AS DECIMAL(22,2)), count(*)
FROM l GROUP BY 2, 3, 4
"""

REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL}),
m AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS period_start, revenue_type,
             CAST(sum(transaction_amount) AS DECIMAL(22,2)) AS total_revenue
      FROM l GROUP BY 1, 2)
SELECT a.period_start, a.revenue_type, a.total_revenue, b.total_revenue AS prior_revenue,
       CASE WHEN b.total_revenue IS NULL OR b.total_revenue = 0 THEN NULL
            ELSE CAST(a.total_revenue - b.total_revenue AS DOUBLE) / CAST(b.total_revenue AS DOUBLE)
       END AS yoy_change
FROM m a LEFT JOIN m b
  ON b.period_start = CAST(a.period_start - INTERVAL 12 MONTH AS DATE)
 AND b.revenue_type IS NOT DISTINCT FROM a.revenue_type
"""

LIFETIME_SALES_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL}),
g AS (
  SELECT CASE grouping(revenue_type, retail_revenue_source) WHEN 0 THEN 'detail'
              WHEN 1 THEN 'type' ELSE 'all' END AS level,
         revenue_type, retail_revenue_source,
         CAST(sum(transaction_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM l GROUP BY ROLLUP (revenue_type, retail_revenue_source))
SELECT level, revenue_type, retail_revenue_source, total_revenue,
       CASE WHEN (SELECT total_revenue FROM g WHERE level = 'all') = 0 THEN NULL
            ELSE CAST(total_revenue AS DOUBLE)
                 / CAST((SELECT total_revenue FROM g WHERE level = 'all') AS DOUBLE) END AS revenue_share
FROM g
"""

ORDER_BANK_RECONCILIATION_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL}),
o AS (SELECT order_date AS d, sum(order_total) AS v FROM order_details
      WHERE order_date IS NOT NULL GROUP BY 1),
b AS (SELECT transaction_date AS d, sum(transaction_amount) AS v FROM l
      WHERE retail_revenue_source = 'WD' GROUP BY 1)
SELECT coalesce(o.d, b.d) AS activity_date,
       CAST(coalesce(o.v, 0) AS DECIMAL(22,2)) AS order_revenue,
       CAST(coalesce(b.v, 0) AS DECIMAL(22,2)) AS bank_wd_revenue,
       CAST(coalesce(o.v, 0) - coalesce(b.v, 0) AS DECIMAL(23,2)) AS difference
FROM o FULL OUTER JOIN b ON o.d = b.d
"""

EVENT_REVENUE_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL}),
e AS (SELECT CAST(strptime(event_start_date, '%m/%d/%Y') AS DATE) AS s,
             CAST(strptime(event_end_date, '%m/%d/%Y') AS DATE) AS t, special_event_name
      FROM event_calendar)
SELECT special_event_name, s AS event_start_date, t AS event_end_date,
       CAST(date_diff('day', s, t) + 1 AS INTEGER) AS event_days,
       count(l.transaction_date) AS transaction_count,
       CAST(coalesce(sum(l.transaction_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(coalesce(sum(l.transaction_amount), 0) AS DOUBLE) / (date_diff('day', s, t) + 1) AS revenue_per_day
FROM e LEFT JOIN l ON l.transaction_date BETWEEN e.s AND e.t
GROUP BY special_event_name, s, t
"""

REVENUE_BY_CALENDAR_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL}), d AS ({DIM_DATE_SQL})
SELECT d.season, d.day_of_week_num, d.day_of_week_name, d.special_event IS NOT NULL AS in_event,
       count(*) AS transaction_count, CAST(sum(l.transaction_amount) AS DECIMAL(22,2)) AS total_revenue
FROM l JOIN d ON l.transaction_date = d.date_key
GROUP BY 1, 2, 3, 4
"""

EVENT_UPLIFT_SQL = f"""
WITH l AS ({REVENUE_LEDGER_SQL}),
d AS (SELECT transaction_date AS day, sum(transaction_amount) AS v FROM l GROUP BY 1),
e AS (SELECT CAST(strptime(event_start_date, '%m/%d/%Y') AS DATE) AS s,
             CAST(strptime(event_end_date, '%m/%d/%Y') AS DATE) AS t, special_event_name
      FROM event_calendar)
SELECT special_event_name, s AS event_start_date, t AS event_end_date,
       CAST(coalesce((SELECT sum(v) FROM d WHERE d.day BETWEEN e.s AND e.t), 0) AS DOUBLE)
         / (date_diff('day', s, t) + 1) AS event_revenue_per_day,
       CAST(coalesce((SELECT sum(v) FROM d WHERE d.day BETWEEN e.s - INTERVAL 28 DAY AND e.s - INTERVAL 1 DAY), 0)
            AS DOUBLE) / 28 AS baseline_revenue_per_day,
       CASE WHEN coalesce((SELECT sum(v) FROM d WHERE d.day BETWEEN e.s - INTERVAL 28 DAY
                                                        AND e.s - INTERVAL 1 DAY), 0) = 0 THEN NULL
            ELSE (CAST(coalesce((SELECT sum(v) FROM d WHERE d.day BETWEEN e.s AND e.t), 0) AS DOUBLE)
                  / (date_diff('day', s, t) + 1))
                 / (CAST((SELECT sum(v) FROM d WHERE d.day BETWEEN e.s - INTERVAL 28 DAY
                                                    AND e.s - INTERVAL 1 DAY) AS DOUBLE) / 28) - 1
       END AS uplift
FROM e
"""

DISTINCT_BANK_LINES_CTE = "WITH bank_feed AS (SELECT DISTINCT bank_date, bank_transaction, bank_transaction_name, bank_memo, bank_amount FROM main.bank_feed)\n"

BANK_LEDGER_DEDUP_SQL = DISTINCT_BANK_LINES_CTE + f"SELECT * FROM ({REVENUE_LEDGER_SQL})"

MONTHLY_CASH_STATEMENT_SQL = DISTINCT_BANK_LINES_CTE + f"""
, lines AS (SELECT *, date_trunc('month', bank_date)::DATE AS m, coalesce(upper(rtrim(bank_transaction, ' ')), '') AS kind FROM ({TRANSACTION_CLASSIFICATION_SQL})),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM lines),
sums AS (
  SELECT months.m AS month_start,
         coalesce(sum(bank_amount) FILTER (kind = 'CREDIT' AND transaction_type = 'Revenue'), 0) AS credit_revenue,
         coalesce(sum(bank_amount) FILTER (transaction_type = 'CashInjection'), 0) AS cash_injections,
         coalesce(sum(bank_amount) FILTER (kind = 'DEBIT'), 0) AS debits,
         coalesce(sum(bank_amount) FILTER (kind NOT IN ('CREDIT', 'DEBIT')), 0) AS unknown_kind,
         coalesce(sum(bank_amount), 0) AS net_change
  FROM months LEFT JOIN lines USING (m) GROUP BY months.m)
SELECT *, sum(net_change) OVER (ORDER BY month_start) AS running_change FROM sums
"""
