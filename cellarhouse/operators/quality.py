"""Data-quality checks over silver.

Each check is a query returning the offending (or, for review checks, the
listed) rows, so a person can inspect them; ``check_summary`` counts what
each returns and reports pass or fail.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarhouse.operators.customers import DIM_CUSTOMERS_SQL, ORDER_LINE_COLUMNS, ORDER_LINES_SQL
from cellarhouse.operators.marketing import (CAMPAIGN_CLEAN_SQL, CAMPAIGN_COLUMNS, FACEBOOK_COLUMNS,
                                             INSTAGRAM_CLEAN_SQL, INSTAGRAM_COLUMNS)
from cellarhouse.operators.revenue import LEDGER_COLUMNS, REVENUE_LEDGER_SQL

# The placeholder the campaign report writes when it has no send date.
PLACEHOLDER_SEND_DATE = "1900-01-01"


def any_null(cols: list[str]) -> Column:
    """True where any of ``cols`` is null."""
    cond = None
    for c in cols:
        t = F.col(c).isNull()
        cond = t if cond is None else (cond | t)
    return cond


def review_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for a person to review."""
    return df.where(predicate)


def check_required_when(df: DataFrame, condition: Column, col: str) -> DataFrame:
    """Rows where ``condition`` holds but ``col`` is null."""
    return df.where(condition & F.col(col).isNull())


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of ``cols``."""
    return df.where(any_null(cols))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row, with their counts (null is a value)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def check_not_blank(df: DataFrame, text_col: str, date_col: str,
                    placeholder: str = PLACEHOLDER_SEND_DATE) -> DataFrame:
    """Rows whose text is empty after trailing spaces are removed, or whose date
    is the placeholder. Nulls are left to the null checks."""
    return df.where((F.rtrim(F.col(text_col)) == "")
                    | (F.col(date_col) == F.lit(placeholder).cast("date")))


def review_complete_customers(customers: DataFrame) -> DataFrame:
    """Customers flagged 'Complete', to confirm the completeness rule by eye."""
    return review_rows(customers, F.col("data_quality_flag") == "Complete")


def check_revenue_missing_type(ledger: DataFrame) -> DataFrame:
    """Ledger rows no revenue-type rule matched (debits and unmatched credits)."""
    return check_not_null(ledger, ["revenue_type"]).select(*LEDGER_COLUMNS)


def check_retail_missing_channel(ledger: DataFrame) -> DataFrame:
    """Retail ledger rows without a sales channel; empty on a correct ledger."""
    return check_required_when(ledger, F.col("revenue_type") == "Retail",
                               "retail_revenue_source").select(*LEDGER_COLUMNS)


def review_hospitality_revenue(ledger: DataFrame) -> DataFrame:
    """Hospitality ledger rows, to confirm only the lodging payers appear."""
    return review_rows(ledger, F.col("revenue_type") == "Hospitality").select(*LEDGER_COLUMNS)


def check_null_order_numbers(lines: DataFrame) -> DataFrame:
    """Order lines without an order number."""
    return check_not_null(lines, ["order_num"]).select(*ORDER_LINE_COLUMNS)


def check_instagram_duplicate_dates(instagram: DataFrame) -> DataFrame:
    """Instagram dates on more than one row, with counts."""
    return check_unique(instagram, "instagram_date")


def check_instagram_null_metrics(instagram: DataFrame) -> DataFrame:
    """Instagram days with a missing metric (follows are already filled)."""
    return check_not_null(instagram, INSTAGRAM_COLUMNS[1:]).select(*INSTAGRAM_COLUMNS)


def check_facebook_duplicate_dates(facebook: DataFrame) -> DataFrame:
    """Facebook dates on more than one row, with counts."""
    return check_unique(facebook, "facebook_date")


def check_facebook_null_metrics(facebook: DataFrame) -> DataFrame:
    """Facebook days with a missing metric."""
    return check_not_null(facebook, FACEBOOK_COLUMNS[1:]).select(*FACEBOOK_COLUMNS)


def check_campaign_duplicate_ids(campaigns: DataFrame) -> DataFrame:
    """Campaign ids on more than one row, with counts (case counts)."""
    return check_unique(campaigns, "unique_id")


def check_campaign_blank_fields(campaigns: DataFrame) -> DataFrame:
    """Campaigns with a blank audience or the placeholder send date."""
    return check_not_blank(campaigns, "email_audience", "send_date").select(*CAMPAIGN_COLUMNS)


LATE_AFTER_DAYS = 7


def export_lateness(orders: DataFrame, bank: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per export day and source, how many rows arrived and how many arrived
    more than ``late_after_days`` days after their order or posting date, with
    the largest delay. Rows without a business date count as arrived, not late.
    """
    def per_source(df: DataFrame, source: str, date_col: str) -> DataFrame:
        lag = F.datediff(F.to_date("exported_at"), F.col(date_col))
        return (df.groupBy(F.lit(source).alias("source"), F.to_date("exported_at").alias("export_date"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count(F.when(lag > late_after_days, 1)).alias("late_rows"),
                     F.max(lag).alias("max_lag_days")))
    return per_source(orders, "order_details", "order_date").unionByName(
        per_source(bank, "bank_feed", "bank_date"))


BANK_LINE_FIELDS = ["bank_date", "bank_transaction", "bank_transaction_name", "bank_memo", "bank_amount"]


def bank_duplicate_lines(bank: DataFrame) -> DataFrame:
    """Bank lines (all fields but the download time, nulls equal) that appear
    in more than one statement download, with the number of downloads and of
    copies, to size double counting before lines are de-duplicated."""
    return (bank.groupBy(*BANK_LINE_FIELDS)
            .agg(F.countDistinct("exported_at").alias("downloads"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("downloads") > 1))


@dataclass(frozen=True)
class Check:
    """A data-quality check: the silver table it reads and the query it runs."""

    check_id: int
    name: str
    table: str  # silver table the check reads
    query: Callable[[DataFrame], DataFrame]
    review: bool = False  # review lists have no pass or fail


CHECKS = (
    Check(1, "review_complete_customers", "dim_customers", review_complete_customers, review=True),
    Check(2, "check_revenue_missing_type", "revenue_ledger", check_revenue_missing_type),
    Check(3, "check_retail_missing_channel", "revenue_ledger", check_retail_missing_channel),
    Check(4, "review_hospitality_revenue", "revenue_ledger", review_hospitality_revenue, review=True),
    Check(5, "check_null_order_numbers", "order_lines", check_null_order_numbers),
    Check(6, "check_instagram_duplicate_dates", "instagram_clean", check_instagram_duplicate_dates),
    Check(7, "check_instagram_null_metrics", "instagram_clean", check_instagram_null_metrics),
    Check(8, "check_facebook_duplicate_dates", "facebook_clean", check_facebook_duplicate_dates),
    Check(9, "check_facebook_null_metrics", "facebook_clean", check_facebook_null_metrics),
    Check(10, "check_campaign_duplicate_ids", "campaign_clean", check_campaign_duplicate_ids),
    Check(11, "check_campaign_blank_fields", "campaign_clean", check_campaign_blank_fields),
)


def check_results(silver: dict[str, DataFrame]) -> dict[int, DataFrame]:
    """The rows each check returns, by check id."""
    return {c.check_id: c.query(silver[c.table]) for c in CHECKS}


def check_summary(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per check: id, name, violations (uncapped) and passed.

    Counts are stacked into one small result; review checks report null.
    """
    parts = []
    for c in CHECKS:
        counted = c.query(silver[c.table]).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(counted.select(F.lit(c.check_id).alias("check_id"),
                                    F.lit(c.name).alias("check_name"), "violations",
                                    (F.lit(None).cast("boolean") if c.review
                                     else (F.col("violations") == 0)).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

REVIEW_COMPLETE_CUSTOMERS_SQL = f"""
SELECT * FROM ({DIM_CUSTOMERS_SQL}) WHERE data_quality_flag = 'Complete'
"""

CHECK_REVENUE_MISSING_TYPE_SQL = f"""
SELECT * FROM ({REVENUE_LEDGER_SQL}) WHERE revenue_type IS NULL
"""

CHECK_RETAIL_MISSING_CHANNEL_SQL = f"""
SELECT * FROM ({REVENUE_LEDGER_SQL}) WHERE revenue_type = 'Retail' AND retail_revenue_source IS NULL
"""

REVIEW_HOSPITALITY_REVENUE_SQL = f"""
SELECT * FROM ({REVENUE_LEDGER_SQL}) WHERE revenue_type = 'Hospitality'
"""

CHECK_NULL_ORDER_NUMBERS_SQL = f"""
SELECT * FROM ({ORDER_LINES_SQL}) WHERE order_num IS NULL
"""

CHECK_INSTAGRAM_DUPLICATE_DATES_SQL = """
SELECT instagram_date, count(*) AS row_count FROM instagram_daily
GROUP BY instagram_date HAVING count(*) > 1
"""

CHECK_INSTAGRAM_NULL_METRICS_SQL = f"""
SELECT * FROM ({INSTAGRAM_CLEAN_SQL})
WHERE instagram_follows IS NULL OR instagram_interactions IS NULL OR instagram_link_clicks IS NULL
   OR instagram_reach IS NULL OR instagram_visits IS NULL
"""

CHECK_FACEBOOK_DUPLICATE_DATES_SQL = """
SELECT facebook_date, count(*) AS row_count FROM facebook_daily
GROUP BY facebook_date HAVING count(*) > 1
"""

CHECK_FACEBOOK_NULL_METRICS_SQL = """
SELECT * FROM facebook_daily
WHERE facebook_follows IS NULL OR facebook_interactions IS NULL OR facebook_link_clicks IS NULL
   OR facebook_reach IS NULL OR facebook_visits IS NULL
"""

CHECK_CAMPAIGN_DUPLICATE_IDS_SQL = """
SELECT unique_id, count(*) AS row_count FROM email_campaigns GROUP BY unique_id HAVING count(*) > 1
"""

CHECK_CAMPAIGN_BLANK_FIELDS_SQL = f"""
SELECT * FROM ({CAMPAIGN_CLEAN_SQL})
WHERE rtrim(email_audience) = '' OR send_date = DATE '1900-01-01'
"""

QUALITY_CHECK_RUN_SQL = f"""
SELECT CAST(check_id AS INTEGER) AS check_id, check_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN check_id IN (1, 4) THEN NULL ELSE violations = 0 END AS passed
FROM (VALUES
  (1, 'review_complete_customers', (SELECT count(*) FROM ({REVIEW_COMPLETE_CUSTOMERS_SQL}))),
  (2, 'check_revenue_missing_type', (SELECT count(*) FROM ({CHECK_REVENUE_MISSING_TYPE_SQL}))),
  (3, 'check_retail_missing_channel', (SELECT count(*) FROM ({CHECK_RETAIL_MISSING_CHANNEL_SQL}))),
  (4, 'review_hospitality_revenue', (SELECT count(*) FROM ({REVIEW_HOSPITALITY_REVENUE_SQL}))),
  (5, 'check_null_order_numbers', (SELECT count(*) FROM ({CHECK_NULL_ORDER_NUMBERS_SQL}))),
  (6, 'check_instagram_duplicate_dates', (SELECT count(*) FROM ({CHECK_INSTAGRAM_DUPLICATE_DATES_SQL}))),
  (7, 'check_instagram_null_metrics', (SELECT count(*) FROM ({CHECK_INSTAGRAM_NULL_METRICS_SQL}))),
  (8, 'check_facebook_duplicate_dates', (SELECT count(*) FROM ({CHECK_FACEBOOK_DUPLICATE_DATES_SQL}))),
  (9, 'check_facebook_null_metrics', (SELECT count(*) FROM ({CHECK_FACEBOOK_NULL_METRICS_SQL}))),
  (10, 'check_campaign_duplicate_ids', (SELECT count(*) FROM ({CHECK_CAMPAIGN_DUPLICATE_IDS_SQL}))),
  (11, 'check_campaign_blank_fields', (SELECT count(*) FROM ({CHECK_CAMPAIGN_BLANK_FIELDS_SQL})))
) t(check_id, check_name, violations)
"""

EXPORT_LATENESS_SQL = """
SELECT 'order_details' AS source, CAST(exported_at AS DATE) AS export_date, count(*) AS rows,
       count(CASE WHEN date_diff('day', order_date, CAST(exported_at AS DATE)) > 7 THEN 1 END) AS late_rows,
       CAST(max(date_diff('day', order_date, CAST(exported_at AS DATE))) AS INTEGER) AS max_lag_days
FROM order_details GROUP BY 1, 2
UNION ALL
SELECT 'bank_feed', CAST(exported_at AS DATE), count(*),
       count(CASE WHEN date_diff('day', bank_date, CAST(exported_at AS DATE)) > 7 THEN 1 END),
       CAST(max(date_diff('day', bank_date, CAST(exported_at AS DATE))) AS INTEGER)
FROM bank_feed GROUP BY 1, 2
"""

BANK_DUPLICATE_LINES_SQL = """
SELECT bank_date, bank_transaction, bank_transaction_name, bank_memo, bank_amount,
       count(DISTINCT exported_at) AS downloads, count(*) AS copies
FROM bank_feed GROUP BY ALL HAVING count(DISTINCT exported_at) > 1
"""
