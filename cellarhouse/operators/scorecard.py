"""The business side by side per day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarhouse.operators.calendar import DIM_DATE_SQL
from cellarhouse.operators.customers import CUSTOMER_FIRST_ORDERS_SQL
from cellarhouse.operators.marketing import CAMPAIGN_CLEAN_SQL
from cellarhouse.operators.revenue import REVENUE_LEDGER_SQL

REVENUE_TYPES = ("Retail", "Hospitality", "Events")


def daily_scorecard(dates: DataFrame, ledger: DataFrame, lines: DataFrame, first_orders: DataFrame,
                    campaigns: DataFrame, facebook: DataFrame, instagram: DataFrame) -> DataFrame:
    """Revenue, orders, new customers, campaigns and social reach of every day in ``dates``.

    Each source is summed by day before it meets the calendar, so all joins are
    between tables of one row per day. A date a platform reports twice counts with
    its highest reach, as later reports add to earlier ones.
    """
    def daily(source: DataFrame, date: str, **values: Column) -> DataFrame:
        return source.groupBy(F.col(date).alias("date_key")).agg(*[v.alias(n) for n, v in values.items()])

    revenue = {f"{t.lower()}_revenue": F.sum(F.when(F.col("revenue_type") == t, F.col("transaction_amount"))) for t in REVENUE_TYPES}
    sources = [daily(ledger, "transaction_date", **revenue),
               daily(lines, "order_date", orders=F.countDistinct("order_num"), order_revenue=F.sum("order_total")),
               daily(first_orders, "first_order_date", new_customers=F.count(F.lit(1))),
               daily(campaigns, "send_date", campaigns_sent=F.countDistinct("unique_id")),
               daily(facebook, "facebook_date", _facebook=F.max("facebook_reach").cast("long")),
               daily(instagram, "instagram_date", _instagram=F.max("instagram_reach").cast("long"))]
    days = reduce(lambda left, right: left.join(right, "date_key", "left"), sources, dates.select("date_key", "is_holiday", "special_event"))
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(22,2)").alias(c)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    reach = F.coalesce(F.col("_facebook") + F.col("_instagram"), "_facebook", "_instagram")
    return days.select("date_key", "is_holiday", "special_event", *[money(c) for c in revenue], count("orders"), money("order_revenue"),
                       count("new_customers"), count("campaigns_sent"), reach.alias("social_reach"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

DAILY_SCORECARD_SQL = f"""
WITH ledger AS ({REVENUE_LEDGER_SQL}), first_orders AS ({CUSTOMER_FIRST_ORDERS_SQL}), campaigns AS ({CAMPAIGN_CLEAN_SQL}),
money AS (SELECT transaction_date AS d, sum(transaction_amount) FILTER (revenue_type = 'Retail') AS retail,
          sum(transaction_amount) FILTER (revenue_type = 'Hospitality') AS hospitality,
          sum(transaction_amount) FILTER (revenue_type = 'Events') AS events FROM ledger GROUP BY 1),
sold AS (SELECT order_date AS d, count(DISTINCT order_num) AS orders, sum(order_total) AS total FROM order_details GROUP BY 1),
new AS (SELECT first_order_date AS d, count(*) AS n FROM first_orders GROUP BY 1),
sent AS (SELECT send_date AS d, count(DISTINCT unique_id) AS n FROM campaigns GROUP BY 1),
reach AS (SELECT d, sum(r) AS r FROM (
  SELECT facebook_date AS d, max(facebook_reach) AS r FROM facebook_daily GROUP BY 1
  UNION ALL SELECT instagram_date, max(instagram_reach) FROM instagram_daily GROUP BY 1) GROUP BY d)
SELECT date_key, is_holiday, special_event, CAST(coalesce(retail, 0) AS DECIMAL(22,2)) AS retail_revenue,
       CAST(coalesce(hospitality, 0) AS DECIMAL(22,2)) AS hospitality_revenue, CAST(coalesce(events, 0) AS DECIMAL(22,2)) AS events_revenue,
       coalesce(orders, 0) AS orders, CAST(coalesce(total, 0) AS DECIMAL(22,2)) AS order_revenue,
       coalesce(new.n, 0) AS new_customers, coalesce(sent.n, 0) AS campaigns_sent, CAST(r AS BIGINT) AS social_reach
FROM ({DIM_DATE_SQL}) LEFT JOIN money ON money.d = date_key LEFT JOIN sold ON sold.d = date_key LEFT JOIN new ON new.d = date_key
LEFT JOIN sent ON sent.d = date_key LEFT JOIN reach ON reach.d = date_key
"""
