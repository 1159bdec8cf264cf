"""Order-line fact and the customer side of the warehouse.

Silver: the order-line fact, contact cleaning, first orders, each customer's
newest row and the customer dimension. Gold: per-customer order metrics,
favourite product, value band, recency and the customer summary.

Every per-customer result is one grouped aggregation keyed by ``cust_num``.
Aggregates combine map-side before the shuffle, so the walk-in account (about
a tenth of all lines) and heavy buyers reach the reducers as one partial row
per map task rather than as millions of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarhouse.functions.segments import DEFAULT_AS_OF, engagement_status, ltv_bucket, wall_clock
from cellarhouse.functions.text import clean_email, clean_zip, full_name, is_guest_name, sku_key

ORDER_LINE_COLUMNS = ["order_num", "order_date", "cust_num", "prod_SKU", "quantity",
                      "prod_sales_price", "prod_item_discount", "order_subtotal",
                      "order_taxes", "order_total"]

# Fields of a customer's newest row, in tie-break order after the three
# recency keys (order_date, order_num, exported_at).
CUSTOMER_ROW_FIELDS = ["cust_status", "cust_first_name", "cust_last_name", "cust_birth_date",
                       "cust_email", "cust_city", "cust_state", "cust_zip"]
RECENCY_KEYS = ["order_date", "order_num", "exported_at"]

DIM_CUSTOMER_COLUMNS = ["cust_num", "cust_status", "cust_full_name", "cust_birth_date",
                        "active_since", "cust_email", "cust_city", "cust_state", "cust_zip",
                        "last_order_date", "cust_tenure_days", "data_quality_flag"]

FIRST_TIME_STATUS = "1stTimeCustomer"


def order_lines(raw_orders: DataFrame) -> DataFrame:
    """Silver order-line fact: order and amount fields of every exported line.

    No row is filtered or deduplicated; customer attributes, the catalogue
    price and the export time are dropped.
    """
    return raw_orders.select(*ORDER_LINE_COLUMNS)


def contact_cleaning(raw_orders: DataFrame) -> DataFrame:
    """Every order line with junk e-mails and ZIP codes nulled out."""
    return raw_orders.select("order_num", "cust_num",
                             clean_email("cust_email").alias("cust_email"),
                             clean_zip("cust_zip").alias("cust_zip"))


def customer_first_orders(raw_orders: DataFrame) -> DataFrame:
    """Earliest order date per customer: where customer tenure starts."""
    return (raw_orders.where(F.col("cust_num").isNotNull())
            .groupBy("cust_num")
            .agg(F.min("order_date").alias("first_order_date")))


def _newest_row():
    """Aggregate picking a customer's newest row as one struct.

    Struct comparison is field by field with nulls lowest, so ``max`` returns
    the row with the greatest order date, then order number, then export time,
    then the remaining fields: exactly one deterministic row per customer.
    """
    return F.max(F.struct(*RECENCY_KEYS, *CUSTOMER_ROW_FIELDS))


def customer_latest_rows(raw_orders: DataFrame) -> DataFrame:
    """Each customer's newest exported row, values copied uncleaned."""
    latest = (raw_orders.where(F.col("cust_num").isNotNull())
              .groupBy("cust_num").agg(_newest_row().alias("r")))
    return latest.select("cust_num", *[F.col("r")[c].alias(c)
                                       for c in RECENCY_KEYS + CUSTOMER_ROW_FIELDS])


def customer_history(raw_orders: DataFrame) -> DataFrame:
    """Every version of a customer's record with its period of validity.

    A customer's record at an export time is the newest row of that export. A
    version starts where a record differs from the one before (nulls equal), so
    exports may be loaded late, twice or in any order. Lines are first folded to one
    row per customer and export, which bounds what one customer sends to a task by
    the number of exports.
    """
    records = (raw_orders.where(F.col("cust_num").isNotNull()).groupBy("cust_num", "exported_at")
               .agg(_newest_row().alias("r")).select("cust_num", "exported_at", F.struct(*[F.col("r")[c].alias(c) for c in CUSTOMER_ROW_FIELDS]).alias("record")))
    in_time = Window.partitionBy("cust_num").orderBy("exported_at")
    starts = (records.withColumn("before", F.lag("record").over(in_time))
              .where(~F.col("record").eqNullSafe(F.col("before"))))
    ends = F.lead("exported_at").over(in_time)
    return starts.select("cust_num", F.row_number().over(in_time).alias("version"), "record.*",
                         F.col("exported_at").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"))


def _dimension_from(latest: DataFrame) -> DataFrame:
    """Derive the customer dimension from (cust_num, active_since, r)."""
    def r(c: str):
        return F.col("r")[c]

    status = F.when(r("cust_status").isNull() & r("cust_first_name").isNotNull()
                    & ~is_guest_name(r("cust_first_name")), F.lit(FIRST_TIME_STATUS)
                    ).otherwise(r("cust_status"))
    zip_clean = clean_zip(r("cust_zip"))
    complete = ((r("cust_first_name").isNotNull() | r("cust_last_name").isNotNull())
                & r("cust_birth_date").isNotNull() & zip_clean.isNotNull())
    return latest.select(
        "cust_num",
        status.alias("cust_status"),
        full_name(r("cust_first_name"), r("cust_last_name")).alias("cust_full_name"),
        r("cust_birth_date").alias("cust_birth_date"),
        F.col("active_since"),
        clean_email(r("cust_email")).alias("cust_email"),
        r("cust_city").alias("cust_city"),
        r("cust_state").alias("cust_state"),
        zip_clean.alias("cust_zip"),
        r("order_date").alias("last_order_date"),
        F.datediff(r("order_date"), F.col("active_since")).cast("int").alias("cust_tenure_days"),
        F.when(complete, "Complete").otherwise("Incomplete").alias("data_quality_flag"),
    )


def dim_customers(raw_orders: DataFrame) -> DataFrame:
    """Customer dimension: one cleaned record per customer from its newest row.

    First order date and newest row come from a single grouped aggregation,
    so the order export is shuffled once.
    """
    latest = (raw_orders.where(F.col("cust_num").isNotNull())
              .groupBy("cust_num")
              .agg(F.min("order_date").alias("active_since"), _newest_row().alias("r")))
    return _dimension_from(latest)


def customer_state(raw_orders: DataFrame) -> DataFrame:
    """Mergeable per-customer state (first order date and newest row).

    ``min`` and ``max`` are associative and idempotent, so states from
    separate batches combine with :func:`merge_customer_states` in any order.
    """
    return (raw_orders.where(F.col("cust_num").isNotNull())
            .groupBy("cust_num")
            .agg(F.min("order_date").alias("active_since"), _newest_row().alias("r")))


def merge_customer_states(states: DataFrame) -> DataFrame:
    """Combine customer states from any number of batches (min and max per customer)."""
    return states.groupBy("cust_num").agg(F.min("active_since").alias("active_since"),
                                          F.max("r").alias("r"))


def dimension_from_state(states: DataFrame) -> DataFrame:
    """The customer dimension from merged customer states."""
    return _dimension_from(states)


def customer_order_metrics(lines: DataFrame) -> DataFrame:
    """Per customer number: distinct orders, spend, mean line total, first and
    last order date and line count. A null customer number is its own group.

    The mean is over lines, not orders, as the warehouse defines it.
    """
    return lines.groupBy("cust_num").agg(
        F.countDistinct("order_num").alias("cust_total_orders"),
        F.sum("order_total").alias("cust_total_spend"),
        F.avg("order_total").alias("cust_avg_spend_per_order"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_line_count"),
    )


def customer_top_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's most frequent priced product by line count.

    Lines are counted per (customer, SKU key) first, so only those counts, not
    the lines, meet the product dimension. Unpriced lines pool into a null
    product that can win; ties go to the smallest key, null last. One
    aggregation per customer keeps both the best priced product and the
    pooled unpriced count, then picks between them.
    """
    per_sku = (lines.groupBy("cust_num", sku_key("prod_SKU").alias("sku"))
               .agg(F.count(F.lit(1)).alias("n")))
    priced = products.select(F.col("prod_SKU").alias("sku"), F.lit(True).alias("_priced"))
    matched = per_sku.join(priced, "sku", "left")
    is_priced = F.coalesce(F.col("_priced"), F.lit(False))
    best = matched.groupBy("cust_num").agg(
        F.min(F.when(is_priced, F.struct((-F.col("n")).alias("neg_n"), F.col("sku")))).alias("p"),
        F.coalesce(F.sum(F.when(~is_priced, F.col("n"))), F.lit(0)).alias("n_null"))
    priced_n = -F.col("p.neg_n")
    null_wins = F.col("p").isNull() | (F.col("n_null") > priced_n)
    return best.select("cust_num",
                       F.when(null_wins, F.lit(None)).otherwise(F.col("p.sku")).alias("cust_top_product"),
                       F.when(null_wins, F.col("n_null")).otherwise(priced_n).cast("bigint").alias("prod_count"))


def ltv_buckets(lines: DataFrame) -> DataFrame:
    """Lifetime-value band per customer from total spend."""
    spend = (lines.where(F.col("cust_num").isNotNull())
             .groupBy("cust_num").agg(F.sum("order_total").alias("cust_total_spend")))
    return spend.select("cust_num", "cust_total_spend",
                        ltv_bucket("cust_total_spend").alias("cust_ltv_bucket"))


def customer_engagement(lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency status per customer: active, at risk or dormant at ``as_of``."""
    last = (lines.where(F.col("cust_num").isNotNull())
            .groupBy("cust_num").agg(F.max("order_date").alias("last_order_date")))
    return last.select("cust_num", "last_order_date",
                       engagement_status("last_order_date", as_of).alias("cust_engagement_status"))


SUMMARY_COLUMNS = ["cust_num", "cust_status", "cust_full_name", "cust_birth_date", "cust_zip",
                   "cust_total_orders", "cust_total_spend", "cust_avg_spend_per_order",
                   "first_order_date", "last_order_date", "cust_tenure_days",
                   "cust_ltv_bucket", "cust_engagement_status", "cust_top_product"]


def customer_summary(customers: DataFrame, lines: DataFrame, products: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gold customer summary: profile, order behaviour, value band, recency and
    favourite product, one row per customer of the dimension.

    ``as_of`` may be a Column such as ``F.localtimestamp()`` so a published
    view evaluates recency when it is queried.
    """
    known = lines.where(F.col("cust_num").isNotNull())
    metrics = customer_order_metrics(known).drop("order_line_count")
    top = customer_top_product(known, products).drop("prod_count")
    out = (customers.select("cust_num", "cust_status", "cust_full_name", "cust_birth_date",
                            "cust_zip", "cust_tenure_days")
           .join(metrics, "cust_num", "left")
           .join(top, "cust_num", "left"))
    clock = wall_clock(as_of)
    out = out.withColumn("cust_ltv_bucket", ltv_bucket("cust_total_spend")) \
             .withColumn("cust_engagement_status", engagement_status("last_order_date", clock))
    return out.select(*SUMMARY_COLUMNS)


def retention_flags(summary: DataFrame) -> DataFrame:
    """Repeat buyers (two or more orders) and retained customers (repeat buyers
    who are not dormant)."""
    repeat = F.coalesce(F.col("cust_total_orders") >= 2, F.lit(False))
    retained = repeat & F.coalesce(F.col("cust_engagement_status") != "Dormant", F.lit(False))
    return summary.select("cust_num", "cust_total_orders", "cust_engagement_status",
                          repeat.alias("is_repeat_buyer"), retained.alias("is_retained"))


# --- winning customers back ---------------------------------------------------

SCORE_CUTOFF = dt.date(2026, 5, 1)
SCORE_MONTHS = 3  # length of the period that is predicted
PAST_PERIODS = 8  # earlier periods to learn from
# Order days a year, counted from the first order with half a year added, so that
# a single recent order isn't taken for a habit.
ORDER_RATE_BANDS = (0.15, 0.3, 0.5, 0.8, 1.2, 2.0, 3.0, 5.0)
PRIOR_CUSTOMERS = 20  # weight of the overall share in each band's share


def _periods(raw_orders: DataFrame, cutoff: dt.date, months: int, past: int) -> DataFrame:
    """``cust_num, period`` (0 from the cutoff, 1 the one before it ...), ``band`` of the order
    rate before the period, from what was known at its start, and ``ordered`` in it.

    Lines are folded to order days first, so a customer with many lines, such as the
    walk-in account, sends at most one row per day. What happened in past periods
    counts as far as it was known at the cutoff.
    """
    days = (raw_orders.where(F.col("cust_num").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("cust_num", "order_date").agg(F.min("exported_at").alias("known_at")))
    known_by = lambda day: F.coalesce(F.col("known_at") < day.cast("timestamp_ntz"), F.lit(False))
    end = F.lit(cutoff)
    found = []
    for period in range(past + 1):
        start = F.add_months(end, -months * period)
        before = (F.col("order_date") < start) & known_by(start)
        inside = (F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, months))
        if period:
            inside = inside & known_by(end)
        years = (F.datediff(start, F.min(F.when(before, F.col("order_date")))) + 182.5) / 365
        rate = F.count_if(before) / years
        band = sum((rate >= F.lit(edge)).cast("int") for edge in ORDER_RATE_BANDS)
        found.append(F.struct(F.lit(period).alias("period"), band.alias("band"), F.coalesce(F.max(inside), F.lit(False)).alias("ordered")))
    return (days.groupBy("cust_num").agg(F.array(*found).alias("periods"))
            .select("cust_num", F.explode("periods").alias("p")).select("cust_num", "p.*").where(F.col("band").isNotNull()))


def repurchase_scores(raw_orders: DataFrame, cutoff: dt.date = SCORE_CUTOFF, months: int = SCORE_MONTHS,
                      past: int = PAST_PERIODS) -> DataFrame:
    """How likely each customer known at ``cutoff`` is to order in the ``months`` after it,
    and whether they did.

    The probability is the share of customers with a like order rate who ordered again
    in earlier periods. Only rows dated and exported before the cutoff count, so later
    rows change no probability. The driver gets one row for each band of rates.
    """
    periods = _periods(raw_orders, cutoff, months, past)
    shares = {r["band"]: (r["n"], r["again"]) for r in periods.where("period > 0").groupBy("band")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("ordered").alias("again")).collect()}
    overall = (sum(again for _, again in shares.values()) + 1) / (sum(n for n, _ in shares.values()) + 2)
    learned = []
    for band in range(len(ORDER_RATE_BANDS) + 1):
        n, again = shares.get(band, (0, 0))
        learned.append(F.lit((again + PRIOR_CUSTOMERS * overall) / (n + PRIOR_CUSTOMERS)))
    return periods.where("period = 0").select("cust_num", F.array(*learned)[F.col("band")].alias("order_probability"), F.col("ordered").alias("ordered_again"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.


def exact_mean_sql(col: str) -> str:
    """Mean of a cents column to six places, rounded half away from zero,
    computed in integers so no floating-point rounding intervenes."""
    s = f"CAST(round(sum({col}) * 100) AS HUGEINT)"
    c = f"count({col})"
    q = (f"CASE WHEN {s} >= 0 THEN (2 * {s} * 10000 + {c}) // (2 * {c}) "
         f"ELSE -((2 * (-{s}) * 10000 + {c}) // (2 * {c})) END")
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / 1000000 AS DECIMAL(16,6))"


ORDER_LINES_SQL = """
SELECT order_num, order_date, cust_num, prod_SKU, quantity, prod_sales_price,
       prod_item_discount, order_subtotal, order_taxes, order_total
FROM order_details
"""

CONTACT_CLEANING_SQL = """
SELECT order_num, cust_num,
       CASE WHEN lower(cust_email) LIKE '%.com' OR lower(cust_email) LIKE '%.net'
              OR lower(cust_email) LIKE '%.org' OR lower(cust_email) LIKE '%.edu'
            THEN cust_email END AS cust_email,
       CASE WHEN length(CAST(cust_zip AS VARCHAR)) = 5 THEN cust_zip END AS cust_zip
FROM order_details
"""

CUSTOMER_FIRST_ORDERS_SQL = """
SELECT cust_num, min(order_date) AS first_order_date
FROM order_details WHERE cust_num IS NOT NULL GROUP BY cust_num
"""

CUSTOMER_LATEST_ROWS_SQL = """
SELECT cust_num, order_date, order_num, exported_at, cust_status, cust_first_name,
       cust_last_name, cust_birth_date, cust_email, cust_city, cust_state, cust_zip
FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_num ORDER BY
      order_date DESC NULLS LAST, order_num DESC NULLS LAST, exported_at DESC NULLS LAST,
      cust_status DESC NULLS LAST, cust_first_name DESC NULLS LAST,
      cust_last_name DESC NULLS LAST, cust_birth_date DESC NULLS LAST,
      cust_email DESC NULLS LAST, cust_city DESC NULLS LAST, cust_state DESC NULLS LAST,
      cust_zip DESC NULLS LAST) AS rn
  FROM order_details WHERE cust_num IS NOT NULL)
WHERE rn = 1
"""

DIM_CUSTOMERS_SQL = f"""
WITH latest AS ({CUSTOMER_LATEST_ROWS_SQL}),
first AS ({CUSTOMER_FIRST_ORDERS_SQL})
SELECT l.cust_num,
       CASE WHEN l.cust_status IS NULL AND l.cust_first_name IS NOT NULL
                 AND upper(rtrim(l.cust_first_name)) <> 'GUEST'
            THEN '1stTimeCustomer' ELSE l.cust_status END AS cust_status,
       l.cust_first_name || ' ' || l.cust_last_name AS cust_full_name,
       l.cust_birth_date,
       f.first_order_date AS active_since,
       CASE WHEN lower(l.cust_email) LIKE '%.com' OR lower(l.cust_email) LIKE '%.net'
              OR lower(l.cust_email) LIKE '%.org' OR lower(l.cust_email) LIKE '%.edu'
            THEN l.cust_email END AS cust_email,
       l.cust_city, l.cust_state,
       CASE WHEN length(CAST(l.cust_zip AS VARCHAR)) = 5 THEN l.cust_zip END AS cust_zip,
       l.order_date AS last_order_date,
       CAST(date_diff('day', f.first_order_date, l.order_date) AS INTEGER) AS cust_tenure_days,
       CASE WHEN (l.cust_first_name IS NOT NULL OR l.cust_last_name IS NOT NULL)
                 AND l.cust_birth_date IS NOT NULL
                 AND length(CAST(l.cust_zip AS VARCHAR)) = 5
            THEN 'Complete' ELSE 'Incomplete' END AS data_quality_flag
FROM latest l JOIN first f USING (cust_num)
"""

CUSTOMER_ORDER_METRICS_SQL = f"""
SELECT cust_num,
       count(DISTINCT order_num) AS cust_total_orders,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS cust_total_spend,
       {exact_mean_sql("order_total")} AS cust_avg_spend_per_order,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       count(*) AS order_line_count
FROM order_details GROUP BY cust_num
"""

DIM_PRODUCTS_SQL = """
SELECT prod_SKU, prod_retail_price FROM (
  SELECT upper(rtrim(prod_SKU)) AS prod_SKU, prod_retail_price,
         row_number() OVER (PARTITION BY upper(rtrim(prod_SKU)) ORDER BY
             order_date DESC NULLS LAST, order_num DESC NULLS LAST,
             exported_at DESC NULLS LAST, prod_retail_price DESC) AS rn
  FROM order_details WHERE prod_SKU IS NOT NULL AND prod_retail_price > 0)
WHERE rn = 1
"""

CUSTOMER_TOP_PRODUCT_SQL = f"""
WITH products AS ({DIM_PRODUCTS_SQL}),
counts AS (
  SELECT o.cust_num, p.prod_SKU AS product, count(*) AS n
  FROM order_details o LEFT JOIN products p ON upper(rtrim(o.prod_SKU)) = p.prod_SKU
  GROUP BY o.cust_num, p.prod_SKU)
SELECT cust_num, product AS cust_top_product, n AS prod_count FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_num
                               ORDER BY n DESC, product ASC NULLS LAST) AS rn
  FROM counts)
WHERE rn = 1
"""

LTV_BUCKETS_SQL = """
SELECT cust_num, CAST(sum(order_total) AS DECIMAL(22,2)) AS cust_total_spend,
       CASE WHEN sum(order_total) >= 1000 THEN 'High Value'
            WHEN sum(order_total) BETWEEN 500 AND 999 THEN 'Mid Value'
            WHEN sum(order_total) BETWEEN 1 AND 499 THEN 'Low Value'
            ELSE 'No Spend' END AS cust_ltv_bucket
FROM order_details WHERE cust_num IS NOT NULL GROUP BY cust_num
"""

ENGAGEMENT_STATUS_SQL = """
SELECT cust_num, max(order_date) AS last_order_date,
       CASE WHEN CAST(max(order_date) AS TIMESTAMP) >= TIMESTAMP '2026-08-01 12:00:00' - INTERVAL 3 MONTH
            THEN 'Active'
            WHEN CAST(max(order_date) AS TIMESTAMP) >= TIMESTAMP '2026-08-01 12:00:00' - INTERVAL 12 MONTH
            THEN 'At Risk' ELSE 'Dormant' END AS cust_engagement_status
FROM order_details WHERE cust_num IS NOT NULL GROUP BY cust_num
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH dim AS ({DIM_CUSTOMERS_SQL}),
m AS ({CUSTOMER_ORDER_METRICS_SQL}),
top AS ({CUSTOMER_TOP_PRODUCT_SQL})
SELECT d.cust_num, d.cust_status, d.cust_full_name, d.cust_birth_date, d.cust_zip,
       m.cust_total_orders, m.cust_total_spend, m.cust_avg_spend_per_order,
       m.first_order_date, m.last_order_date, d.cust_tenure_days,
       CASE WHEN m.cust_total_spend >= 1000 THEN 'High Value'
            WHEN m.cust_total_spend BETWEEN 500 AND 999 THEN 'Mid Value'
            WHEN m.cust_total_spend BETWEEN 1 AND 499 THEN 'Low Value'
            ELSE 'No Spend' END AS cust_ltv_bucket,
       CASE WHEN CAST(m.last_order_date AS TIMESTAMP) >= TIMESTAMP '2026-08-01 12:00:00' - INTERVAL 3 MONTH
            THEN 'Active'
            WHEN CAST(m.last_order_date AS TIMESTAMP) >= TIMESTAMP '2026-08-01 12:00:00' - INTERVAL 12 MONTH
            THEN 'At Risk' ELSE 'Dormant' END AS cust_engagement_status,
       t.cust_top_product
FROM dim d LEFT JOIN m USING (cust_num) LEFT JOIN top t USING (cust_num)
"""

RETENTION_FLAGS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT cust_num, cust_total_orders, cust_engagement_status,
       coalesce(cust_total_orders >= 2, false) AS is_repeat_buyer,
       coalesce(cust_total_orders >= 2, false)
         AND coalesce(cust_engagement_status <> 'Dormant', false) AS is_retained
FROM s
"""

CUSTOMER_HISTORY_SQL = f"""
WITH records AS (
  SELECT cust_num, exported_at, {", ".join(CUSTOMER_ROW_FIELDS)}
  FROM order_details WHERE cust_num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cust_num, exported_at ORDER BY order_date DESC NULLS LAST, order_num DESC NULLS LAST,
                             {", ".join(f"{c} DESC NULLS LAST" for c in CUSTOMER_ROW_FIELDS)}) = 1),
starts AS (
  SELECT * FROM records WINDOW w AS (PARTITION BY cust_num ORDER BY exported_at)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in CUSTOMER_ROW_FIELDS)})
SELECT cust_num, CAST(row_number() OVER w AS INT) AS version, {", ".join(CUSTOMER_ROW_FIELDS)},
       exported_at AS valid_from, lead(exported_at) OVER w AS valid_to, lead(exported_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY cust_num ORDER BY exported_at)
"""
