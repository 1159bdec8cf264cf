"""Customer reporting: demographics, segments, top lists, activity and cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarhouse.functions.calendar import month_start
from cellarhouse.functions.segments import age_band, tenure_band
from cellarhouse.operators.customers import CUSTOMER_SUMMARY_SQL, DIM_CUSTOMERS_SQL
from cellarhouse.operators.ranking import top_k

DEFAULT_AGE_AS_OF = dt.date(2026, 8, 1)


def _spend_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum("cust_total_spend"), F.lit(0)).cast("decimal(32,2)").alias("total_spend"))


def sales_by_age_band(summary: DataFrame, as_of: dt.date = DEFAULT_AGE_AS_OF) -> DataFrame:
    """Customers and spend per age band on ``as_of``, with an 'Unknown' band."""
    return _spend_by(summary.withColumn("age_band", age_band("cust_birth_date", as_of)), "age_band")


def revenue_by_segment(summary: DataFrame) -> DataFrame:
    """Customers and spend by value band, tenure band and loyalty status.

    The three segmentations share one scan: each customer row is expanded into
    its three (kind, segment) pairs and aggregated once.
    """
    pairs = F.array(
        F.struct(F.lit("ltv").alias("k"), F.col("cust_ltv_bucket").alias("s")),
        F.struct(F.lit("tenure").alias("k"), tenure_band("cust_tenure_days").alias("s")),
        F.struct(F.lit("status").alias("k"), F.col("cust_status").alias("s")))
    expanded = summary.select(F.inline(pairs), "cust_total_spend") \
                      .withColumnRenamed("k", "segment_kind").withColumnRenamed("s", "segment")
    return _spend_by(expanded, "segment_kind", "segment")


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending customers; ties go to the smaller number."""
    spenders = summary.where(F.col("cust_total_spend").isNotNull())
    ranked = top_k(spenders, [F.col("cust_total_spend").desc(), F.col("cust_num").asc()], k, "spend_rank")
    return ranked.select("spend_rank", "cust_num", "cust_full_name", "cust_total_spend")


def top_cities(lines: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` home cities (city, state as stored) with the most distinct orders.

    Lines are reduced to distinct (customer, order) pairs before they meet the
    customer dimension.
    """
    pairs = (lines.where(F.col("cust_num").isNotNull() & F.col("order_num").isNotNull())
             .select("cust_num", "order_num").distinct())
    homes = customers.where(F.col("cust_city").isNotNull()).select("cust_num", "cust_city", "cust_state")
    custs = homes.groupBy("cust_city", "cust_state").agg(F.count(F.lit(1)).alias("_c"))
    orders = (pairs.join(homes, "cust_num")
              .groupBy("cust_city", "cust_state")
              .agg(F.countDistinct("order_num").alias("order_count")))
    # Customers of a city with no numbered orders still count toward it.
    both = custs.join(orders, ["cust_city", "cust_state"], "left").select(
        "cust_city", "cust_state", F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.col("_c").alias("customer_count"))
    ranked = top_k(both, [F.col("order_count").desc(), F.col("cust_city").asc(),
                          F.col("cust_state").asc_nulls_last()], k, "city_rank")
    return ranked.select("city_rank", "cust_city", "cust_state", "order_count", "customer_count")


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Active customers, orders, lines and revenue per month.

    Lines are folded to one row per order and customer before the two distinct
    counts, which copy their input.
    """
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month_start"), "order_num", "cust_num")
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum("order_total").alias("_revenue"))
            .groupBy("month_start")
            .agg(F.countDistinct("cust_num").alias("active_customers"),
                 F.countDistinct("order_num").alias("orders"),
                 F.sum("_lines").alias("lines"),
                 F.sum("_revenue").cast("decimal(22,2)").alias("revenue")))


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and how many of each buy in later months.

    Lines shrink to distinct (customer, month) pairs first; a customer's cohort
    is the earliest of its months, so every step after that works on pairs.
    """
    active = (lines.where(F.col("cust_num").isNotNull() & F.col("order_date").isNotNull())
              .select("cust_num", month_start("order_date").alias("m")).distinct())
    cohort = active.groupBy("cust_num").agg(F.min("m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("m", "cohort_month").cast("int")
    counts = (active.join(cohort, "cust_num")
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since",
                                                     "active_customers", "cohort_size")


def repeat_purchase_interval(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Days between a customer's consecutive distinct order dates, summarised
    per loyalty status: customers with a repeat purchase, gaps counted, and
    the mean and longest gap in days.

    Lines shrink to distinct (customer, date) pairs; the gap to the previous
    date is a window over one customer's dates, at most one row per day.
    """
    days = (lines.where(F.col("cust_num").isNotNull() & F.col("order_date").isNotNull())
            .select("cust_num", "order_date").distinct())
    prev = F.lag("order_date").over(Window.partitionBy("cust_num").orderBy("order_date"))
    gaps = days.select("cust_num", F.datediff("order_date", prev).alias("gap")).where(F.col("gap").isNotNull())
    per = gaps.join(customers.select("cust_num", "cust_status"), "cust_num")
    return per.groupBy("cust_status").agg(
        F.countDistinct("cust_num").alias("repeat_customers"),
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

SALES_BY_AGE_BAND_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
a AS (SELECT *, CAST(year(DATE '2026-08-01') - year(cust_birth_date)
                     - CASE WHEN month(cust_birth_date) > 8
                              OR (month(cust_birth_date) = 8 AND day(cust_birth_date) > 1)
                            THEN 1 ELSE 0 END AS INTEGER) AS age
      FROM s)
SELECT CASE WHEN cust_birth_date IS NULL OR cust_birth_date > DATE '2026-08-01' OR age > 110 THEN 'Unknown'
            WHEN age < 25 THEN 'Under 25' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44'
            WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS customer_count,
       CAST(coalesce(sum(cust_total_spend), 0) AS DECIMAL(32,2)) AS total_spend
FROM a GROUP BY 1
"""

REVENUE_BY_SEGMENT_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
x AS (
  SELECT 'ltv' AS segment_kind, cust_ltv_bucket AS segment, cust_total_spend FROM s
  UNION ALL
  SELECT 'tenure', CASE WHEN cust_tenure_days IS NULL THEN 'Unknown'
                        WHEN cust_tenure_days < 365 THEN 'Under 1 year'
                        WHEN cust_tenure_days <= 1095 THEN '1-3 years' ELSE 'Over 3 years' END,
         cust_total_spend FROM s
  UNION ALL
  SELECT 'status', cust_status, cust_total_spend FROM s)
SELECT segment_kind, segment, count(*) AS customer_count,
       CAST(coalesce(sum(cust_total_spend), 0) AS DECIMAL(32,2)) AS total_spend
FROM x GROUP BY 1, 2
"""

TOP_CUSTOMERS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY cust_total_spend DESC, cust_num) AS INTEGER) AS spend_rank,
       cust_num, cust_full_name, cust_total_spend
FROM s WHERE cust_total_spend IS NOT NULL
ORDER BY cust_total_spend DESC, cust_num LIMIT 10
"""

TOP_CITIES_SQL = f"""
WITH d AS ({DIM_CUSTOMERS_SQL}),
g AS (
  SELECT d.cust_city, d.cust_state, count(DISTINCT o.order_num) AS order_count,
         count(DISTINCT d.cust_num) AS customer_count
  FROM d LEFT JOIN order_details o ON o.cust_num = d.cust_num
  WHERE d.cust_city IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, cust_city, cust_state NULLS LAST) AS INTEGER)
         AS city_rank, cust_city, cust_state, order_count, customer_count
FROM g ORDER BY order_count DESC, cust_city, cust_state NULLS LAST LIMIT 10
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       count(DISTINCT cust_num) AS active_customers, count(DISTINCT order_num) AS orders,
       count(*) AS lines, CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue
FROM order_details WHERE order_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT cust_num, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM order_details WHERE cust_num IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT cust_num, min(m) AS cohort_month FROM a GROUP BY 1),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(z.cohort_size) AS cohort_size
FROM a JOIN c USING (cust_num) JOIN z USING (cohort_month)
GROUP BY 1, 2
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH d AS (SELECT DISTINCT cust_num, order_date FROM order_details
           WHERE cust_num IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT cust_num, date_diff('day', lag(order_date) OVER (PARTITION BY cust_num ORDER BY order_date),
                                 order_date) AS gap FROM d),
c AS ({DIM_CUSTOMERS_SQL})
SELECT c.cust_status, count(DISTINCT g.cust_num) AS repeat_customers, count(*) AS gaps,
       avg(g.gap) AS mean_gap_days, CAST(max(g.gap) AS INTEGER) AS max_gap_days
FROM g JOIN c USING (cust_num) WHERE g.gap IS NOT NULL GROUP BY 1
"""
