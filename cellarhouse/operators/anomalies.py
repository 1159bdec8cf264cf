"""Days whose revenue is far from what is usual for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarhouse.operators.revenue import REVENUE_LEDGER_SQL

WEEKS_BEFORE = 13
YEAR_AGO_WEEKS = (50, 54)  # a year ago, two weeks either way
FIXED_HOLIDAYS = ("01-01", "07-04", "12-25")  # compared with the same date, not the weekday


def revenue_anomalies(ledger: DataFrame, times: float = 6) -> DataFrame:
    """Days whose revenue differs from the usual revenue of their weekday and from
    that of a year ago, both by more than ``times`` the usual spread.

    Medians keep a single odd day from moving what is usual; the look a year back
    spares seasonal peaks. Ledger lines are summed by day first, so all windows
    run over one row per calendar day.
    """
    daily = (ledger.where(F.col("revenue_type").isNotNull()).groupBy(F.col("transaction_date").alias("revenue_date"))
             .agg(F.sum("transaction_amount").alias("revenue")))
    days = daily.agg(F.min("revenue_date").alias("first"), F.max("revenue_date").alias("last"))
    days = days.select("first", F.explode(F.sequence("first", "last")).alias("revenue_date"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)")
    filled = days.join(daily, "revenue_date", "left").withColumn("revenue", revenue)

    weekday = Window.partitionBy(F.dayofweek("revenue_date")).orderBy("revenue_date")
    same_date = Window.partitionBy(F.month("revenue_date"), F.dayofmonth("revenue_date")).orderBy("revenue_date")
    weeks = lambda first, last: F.sort_array(F.collect_list("revenue").over(weekday.rowsBetween(-last, -first)))
    middle = lambda values, count: F.get(values, F.lit(count // 2))
    nearest, furthest = YEAR_AGO_WEEKS
    on_holiday = F.date_format("revenue_date", "MM-dd").isin(*FIXED_HOLIDAYS)
    judged = (filled.withColumn("before", weeks(1, WEEKS_BEFORE))
              .withColumn("year_ago", middle(weeks(nearest, furthest), furthest - nearest + 1))
              .withColumn("date_year_ago", F.lag("revenue").over(same_date))
              .where(F.datediff("revenue_date", "first") >= 7 * furthest)
              .withColumn("usual_revenue", middle(F.col("before"), WEEKS_BEFORE))
              .withColumn("last_year_revenue", F.when(on_holiday, F.col("date_year_ago")).otherwise(F.col("year_ago")))
              .withColumn("spread", middle(F.sort_array(F.transform("before", lambda r: F.abs(r - F.col("usual_revenue")))), WEEKS_BEFORE)))
    far = lambda from_: F.abs(F.col("revenue") - F.col(from_)) > F.col("spread") * times
    return (judged.where(far("usual_revenue") & far("last_year_revenue"))
            .select("revenue_date", "revenue", "usual_revenue", "last_year_revenue", "spread"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

REVENUE_ANOMALIES_SQL = f"""
WITH typed AS (SELECT transaction_date AS d, transaction_amount AS a FROM ({REVENUE_LEDGER_SQL}) WHERE revenue_type IS NOT NULL),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM typed),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
daily AS (SELECT days.d, CAST(coalesce(sum(a), 0) AS DECIMAL(22,2)) AS r FROM days LEFT JOIN typed USING (d) GROUP BY days.d),
usual AS (
  SELECT x.d, x.r, quantile_disc(y.r, 0.5) AS u, list(y.r) AS rs
  FROM daily x JOIN daily y ON (x.d - y.d) % 7 = 0 AND x.d - y.d BETWEEN 7 AND 91
  WHERE x.d >= (SELECT lo FROM span) + 378 GROUP BY x.d, x.r),
spreads AS (SELECT d, quantile_disc(s, 0.5) AS spread FROM (SELECT d, abs(unnest(rs) - u) AS s FROM usual) GROUP BY d),
year_ago AS (
  SELECT x.d, quantile_disc(y.r, 0.5) AS l FROM daily x JOIN daily y
    ON CASE WHEN strftime(x.d, '%m-%d') IN ('01-01', '07-04', '12-25') THEN y.d = CAST(x.d - INTERVAL 1 YEAR AS DATE)
            ELSE x.d - y.d IN (350, 357, 364, 371, 378) END
  GROUP BY x.d)
SELECT d AS revenue_date, r AS revenue, u AS usual_revenue, l AS last_year_revenue, spread
FROM usual JOIN spreads USING (d) JOIN year_ago USING (d)
WHERE abs(r - u) > 6 * spread AND abs(r - l) > 6 * spread
"""
