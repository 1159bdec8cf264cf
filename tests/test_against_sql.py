"""Every query with reference SQL gives the same rows as that SQL in DuckDB,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from cellarhouse.operators import calendar as cal
from cellarhouse.operators import customers as cust
from cellarhouse.operators import marketing as mkt
from cellarhouse.operators import anomalies, privacy, products, quality, reports, revenue, scorecard
from cellarhouse.plans import jobs, refresh
from cellarhouse.streaming import streams
from tests.helpers import assert_same, data_dir, duck

CASES = {
    "order_lines": cust.ORDER_LINES_SQL,
    "contact_cleaning": cust.CONTACT_CLEANING_SQL,
    "customer_first_orders": cust.CUSTOMER_FIRST_ORDERS_SQL,
    "customer_latest_rows": cust.CUSTOMER_LATEST_ROWS_SQL,
    "dim_customers": cust.DIM_CUSTOMERS_SQL,
    "customer_order_metrics": cust.CUSTOMER_ORDER_METRICS_SQL,
    "dim_products": cust.DIM_PRODUCTS_SQL,
    "customer_top_product": cust.CUSTOMER_TOP_PRODUCT_SQL,
    "ltv_buckets": cust.LTV_BUCKETS_SQL,
    "engagement_status": cust.ENGAGEMENT_STATUS_SQL,
    "customer_summary": cust.CUSTOMER_SUMMARY_SQL,
    "retention_flags": cust.RETENTION_FLAGS_SQL,
    "customer_history": cust.CUSTOMER_HISTORY_SQL,
    "products_bought_together": products.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "bank_ledger_dedup": revenue.BANK_LEDGER_DEDUP_SQL,
    "monthly_cash_statement": revenue.MONTHLY_CASH_STATEMENT_SQL,
    "revenue_anomalies": anomalies.REVENUE_ANOMALIES_SQL,
    "k_anonymous_customers": privacy.K_ANONYMOUS_CUSTOMERS_SQL,
    "next_product_offers": products.NEXT_PRODUCT_OFFERS_SQL,
    "daily_scorecard": scorecard.DAILY_SCORECARD_SQL,
    "product_summary": products.PRODUCT_SUMMARY_SQL,
    "product_status": products.PRODUCT_STATUS_SQL,
    "product_monthly_sales": products.PRODUCT_MONTHLY_SALES_SQL,
    "transaction_classification": revenue.TRANSACTION_CLASSIFICATION_SQL,
    "revenue_ledger": revenue.REVENUE_LEDGER_SQL,
    "amount_perturbation": revenue.AMOUNT_PERTURBATION_SQL,
    "revenue_daily": revenue.REVENUE_DAILY_SQL,
    "revenue_trend": revenue.REVENUE_TREND_SQL,
    "revenue_year_over_year": revenue.REVENUE_YEAR_OVER_YEAR_SQL,
    "lifetime_sales": revenue.LIFETIME_SALES_SQL,
    "order_bank_reconciliation": revenue.ORDER_BANK_RECONCILIATION_SQL,
    "load_event_calendar": cal.LOAD_EVENT_CALENDAR_SQL,
    "calendar_overlap_check": cal.CALENDAR_OVERLAP_CHECK_SQL,
    "dim_date": cal.DIM_DATE_SQL,
    "facebook_clean": mkt.FACEBOOK_CLEAN_SQL,
    "instagram_clean": mkt.INSTAGRAM_CLEAN_SQL,
    "campaign_clean": mkt.CAMPAIGN_CLEAN_SQL,
    "social_daily": mkt.SOCIAL_DAILY_SQL,
    "social_engagement": mkt.SOCIAL_ENGAGEMENT_SQL,
    "email_performance": mkt.EMAIL_PERFORMANCE_SQL,
    "audience_trend": mkt.AUDIENCE_TREND_SQL,
    "top_campaigns": mkt.TOP_CAMPAIGNS_SQL,
    "review_complete_customers": quality.REVIEW_COMPLETE_CUSTOMERS_SQL,
    "check_revenue_missing_type": quality.CHECK_REVENUE_MISSING_TYPE_SQL,
    "check_retail_missing_channel": quality.CHECK_RETAIL_MISSING_CHANNEL_SQL,
    "review_hospitality_revenue": quality.REVIEW_HOSPITALITY_REVENUE_SQL,
    "check_null_order_numbers": quality.CHECK_NULL_ORDER_NUMBERS_SQL,
    "check_instagram_duplicate_dates": quality.CHECK_INSTAGRAM_DUPLICATE_DATES_SQL,
    "check_instagram_null_metrics": quality.CHECK_INSTAGRAM_NULL_METRICS_SQL,
    "check_facebook_duplicate_dates": quality.CHECK_FACEBOOK_DUPLICATE_DATES_SQL,
    "check_facebook_null_metrics": quality.CHECK_FACEBOOK_NULL_METRICS_SQL,
    "check_campaign_duplicate_ids": quality.CHECK_CAMPAIGN_DUPLICATE_IDS_SQL,
    "check_campaign_blank_fields": quality.CHECK_CAMPAIGN_BLANK_FIELDS_SQL,
    "quality_checks": quality.QUALITY_CHECK_RUN_SQL,
    "sales_by_age_band": reports.SALES_BY_AGE_BAND_SQL,
    "revenue_by_segment": reports.REVENUE_BY_SEGMENT_SQL,
    "top_customers": reports.TOP_CUSTOMERS_SQL,
    "top_cities": reports.TOP_CITIES_SQL,
    "monthly_active_customers": reports.MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "customer_cohorts": reports.CUSTOMER_COHORTS_SQL,
    "product_price_history": products.PRODUCT_PRICE_HISTORY_SQL,
    "category_monthly_sales": products.CATEGORY_MONTHLY_SALES_SQL,
    "pseudonymize_customers": privacy.PSEUDONYMIZE_CUSTOMERS_SQL,
    "export_lateness": quality.EXPORT_LATENESS_SQL,
    "campaign_weekday_performance": mkt.CAMPAIGN_WEEKDAY_PERFORMANCE_SQL,
    "repeat_purchase_interval": reports.REPEAT_PURCHASE_INTERVAL_SQL,
    "event_revenue": revenue.EVENT_REVENUE_SQL,
    "revenue_by_calendar": revenue.REVENUE_BY_CALENDAR_SQL,
    "bank_duplicate_lines": quality.BANK_DUPLICATE_LINES_SQL,
    "event_uplift": revenue.EVENT_UPLIFT_SQL,
    "load_bank_feed": refresh.LOAD_BANK_FEED_SQL,
    "load_order_details": refresh.LOAD_ORDER_DETAILS_SQL,
    "load_email_campaigns": refresh.LOAD_EMAIL_CAMPAIGNS_SQL,
    "quality_check_run": refresh.QUALITY_CHECK_RUN_SQL,
    "gold_publish": refresh.GOLD_PUBLISH_SQL,
    "warehouse_refresh": refresh.WAREHOUSE_REFRESH_SQL,
    "calendar_refresh": cal.CALENDAR_REFRESH_SQL,
    "stream_revenue_ledger": revenue.REVENUE_LEDGER_SQL,
    "stream_order_lines_dedup": streams.DISTINCT_ORDER_ROWS_SQL,
    "stream_revenue_daily": revenue.REVENUE_DAILY_SQL,
    "order_lines_upsert": streams.CURRENT_ORDERS_SQL,
    "customer_dimension_upsert": cust.DIM_CUSTOMERS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, CASES[name])
