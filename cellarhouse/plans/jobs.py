"""One job per reporting query: read the raw exports in a folder, build what
the query needs with the operators, and return the result DataFrame lazily.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds the raw
exports (``order_details``, ``bank_feed``, ``email_campaigns``,
``facebook_daily``, ``instagram_daily``, ``event_calendar``) as Parquet or CSV.
"""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.operators import calendar as cal
from cellarhouse.operators import customers as cust
from cellarhouse.operators import marketing as mkt
from cellarhouse.operators import anomalies, demand, people, privacy, products, quality, reports, revenue, scorecard, sketches
from cellarhouse.plans import refresh, sharing
from cellarhouse.sources.exports import read_source
from cellarhouse.sources.schemas import BRONZE_SOURCES
from cellarhouse.streaming import streams


class Exports:
    """Lazy readers of the raw exports in one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.source_dir, name)

    # Silver built on the fly from the raw exports.
    def lines(self) -> DataFrame:
        return cust.order_lines(self.order_details)

    def customers(self) -> DataFrame:
        return cust.dim_customers(self.order_details)

    def products(self) -> DataFrame:
        return products.dim_products(self.order_details)

    def ledger(self) -> DataFrame:
        return revenue.revenue_ledger(self.bank_feed)

    def events(self) -> DataFrame:
        return cal.load_event_calendar(self.event_calendar)

    def campaigns(self) -> DataFrame:
        return mkt.campaign_clean(self.email_campaigns)

    def facebook(self) -> DataFrame:
        return mkt.facebook_clean(self.facebook_daily)

    def instagram(self) -> DataFrame:
        return mkt.instagram_clean(self.instagram_daily)

    def summary(self) -> DataFrame:
        return cust.customer_summary(self.customers(), self.lines(), self.products())

    def product_summary(self) -> DataFrame:
        return products.product_summary(self.lines(), self.products())


# --- silver -----------------------------------------------------------------

def order_lines(spark, source_dir):
    """Silver order-line fact: every exported line's order and amount fields, unfiltered."""
    return cust.order_lines(Exports(spark, source_dir).order_details)


def contact_cleaning(spark, source_dir):
    """Every order line's e-mail and ZIP after the suffix and five-character rules."""
    return cust.contact_cleaning(Exports(spark, source_dir).order_details)


def customer_first_orders(spark, source_dir):
    """Earliest order date of each customer."""
    return cust.customer_first_orders(Exports(spark, source_dir).order_details)


def customer_latest_rows(spark, source_dir):
    """Each customer's newest exported row, uncleaned."""
    return cust.customer_latest_rows(Exports(spark, source_dir).order_details)


def dim_customers(spark, source_dir):
    """Customer dimension: one cleaned record per customer with tenure and completeness flag."""
    return Exports(spark, source_dir).customers()


def dim_products(spark, source_dir):
    """Product dimension: latest positive catalogue price per SKU key."""
    return Exports(spark, source_dir).products()


def transaction_classification(spark, source_dir):
    """Bank lines with a non-null amount labelled revenue or cash injection, with revenue type."""
    return revenue.transaction_classification(Exports(spark, source_dir).bank_feed)


def revenue_ledger(spark, source_dir):
    """Silver revenue ledger: revenue lines with revenue type and sales channel, amounts unchanged."""
    return Exports(spark, source_dir).ledger()


def amount_perturbation(spark, source_dir, seed: str = "0"):
    """The revenue ledger with amounts anonymised by a seeded factor between 1.00 and 3.00."""
    return revenue.perturb_amounts(Exports(spark, source_dir).ledger(), seed)


def facebook_clean(spark, source_dir):
    """Silver Facebook daily table, the report unchanged."""
    return Exports(spark, source_dir).facebook()


def instagram_clean(spark, source_dir):
    """Silver Instagram daily table in Facebook's column order, missing follows as zero."""
    return Exports(spark, source_dir).instagram()


def campaign_clean(spark, source_dir):
    """Silver campaigns: no titles or subjects, send date and whole-second send time."""
    return Exports(spark, source_dir).campaigns()


# --- calendar ---------------------------------------------------------------

def load_event_calendar(spark, source_dir):
    """Special events parsed from month/day/year text (unusable rows left out)."""
    return Exports(spark, source_dir).events()


def calendar_overlap_check(spark, source_dir):
    """Pairs of special events whose date intervals overlap; empty when none do."""
    return cal.calendar_overlaps(Exports(spark, source_dir).events())


def dim_date(spark, source_dir):
    """Date dimension 2018-2026 with calendar parts, flags and the special event of each day."""
    return cal.dim_date(spark, Exports(spark, source_dir).events())


# --- gold -------------------------------------------------------------------

def revenue_daily(spark, source_dir):
    """Daily revenue by revenue type within the reporting window."""
    return revenue.revenue_daily(Exports(spark, source_dir).ledger())


def social_daily(spark, source_dir):
    """Facebook and Instagram metrics per Facebook day with totals and a surrogate id."""
    x = Exports(spark, source_dir)
    return mkt.social_daily(x.facebook(), x.instagram())


def product_summary(spark, source_dir):
    """Per priced product: price, units, orders, revenue, discounts, first and last sale."""
    return Exports(spark, source_dir).product_summary()


def customer_order_metrics(spark, source_dir):
    """Per customer number: distinct orders, spend, mean line total, dates and line count."""
    return cust.customer_order_metrics(Exports(spark, source_dir).lines())


def customer_top_product(spark, source_dir):
    """Each customer's most frequent priced product by order lines."""
    x = Exports(spark, source_dir)
    return cust.customer_top_product(x.lines(), x.products())


def ltv_buckets(spark, source_dir):
    """Each customer's total spend and lifetime-value band."""
    return cust.ltv_buckets(Exports(spark, source_dir).lines())


def engagement_status(spark, source_dir):
    """Each customer's last order date and recency status."""
    return cust.customer_engagement(Exports(spark, source_dir).lines())


def customer_summary(spark, source_dir):
    """Gold customer summary: profile, orders, spend, value band, recency and top product."""
    return Exports(spark, source_dir).summary()


# --- quality ----------------------------------------------------------------

def review_complete_customers(spark, source_dir):
    """Customers flagged complete, for review."""
    return quality.review_complete_customers(Exports(spark, source_dir).customers())


def check_revenue_missing_type(spark, source_dir):
    """Revenue ledger rows without a revenue type."""
    return quality.check_revenue_missing_type(Exports(spark, source_dir).ledger())


def check_retail_missing_channel(spark, source_dir):
    """Retail revenue rows without a sales channel."""
    return quality.check_retail_missing_channel(Exports(spark, source_dir).ledger())


def review_hospitality_revenue(spark, source_dir):
    """Hospitality revenue rows, for review."""
    return quality.review_hospitality_revenue(Exports(spark, source_dir).ledger())


def check_null_order_numbers(spark, source_dir):
    """Order lines without an order number."""
    return quality.check_null_order_numbers(Exports(spark, source_dir).lines())


def check_instagram_duplicate_dates(spark, source_dir):
    """Instagram dates reported more than once, with counts."""
    return quality.check_instagram_duplicate_dates(Exports(spark, source_dir).instagram())


def check_instagram_null_metrics(spark, source_dir):
    """Instagram days with a missing metric."""
    return quality.check_instagram_null_metrics(Exports(spark, source_dir).instagram())


def check_facebook_duplicate_dates(spark, source_dir):
    """Facebook dates reported more than once, with counts."""
    return quality.check_facebook_duplicate_dates(Exports(spark, source_dir).facebook())


def check_facebook_null_metrics(spark, source_dir):
    """Facebook days with a missing metric."""
    return quality.check_facebook_null_metrics(Exports(spark, source_dir).facebook())


def check_campaign_duplicate_ids(spark, source_dir):
    """Campaign ids reported more than once, with counts."""
    return quality.check_campaign_duplicate_ids(Exports(spark, source_dir).campaigns())


def check_campaign_blank_fields(spark, source_dir):
    """Campaigns with a blank audience or the placeholder send date."""
    return quality.check_campaign_blank_fields(Exports(spark, source_dir).campaigns())


def silver_in_memory(x: Exports) -> dict[str, DataFrame]:
    """The seven silver tables as lazy plans over the raw exports."""
    return {"order_lines": x.lines(), "dim_customers": x.customers(),
            "dim_products": x.products(), "revenue_ledger": x.ledger(),
            "facebook_clean": x.facebook(), "instagram_clean": x.instagram(),
            "campaign_clean": x.campaigns()}


def quality_checks(spark, source_dir):
    """Check counts over silver built in memory from the raw exports."""
    return quality.check_summary(silver_in_memory(Exports(spark, source_dir)))


# --- reports ----------------------------------------------------------------

def revenue_trend(spark, source_dir):
    """Monthly and quarterly revenue and line counts by revenue type and channel."""
    return revenue.revenue_trend(Exports(spark, source_dir).ledger())


def revenue_year_over_year(spark, source_dir):
    """Monthly revenue by type against the same month a year earlier."""
    return revenue.revenue_year_over_year(Exports(spark, source_dir).ledger())


def event_revenue(spark, source_dir):
    """Revenue in total and per day for each special-event occurrence."""
    x = Exports(spark, source_dir)
    return revenue.event_revenue(x.ledger(), x.events())


def lifetime_sales(spark, source_dir):
    """All-time revenue and share by type and channel with subtotals and a grand total."""
    return revenue.lifetime_sales(Exports(spark, source_dir).ledger())


def revenue_by_calendar(spark, source_dir):
    """Revenue by season, weekday and whether a special event was running."""
    x = Exports(spark, source_dir)
    return revenue.revenue_by_calendar(x.ledger(), cal.dim_date(spark, x.events()))


def order_bank_reconciliation(spark, source_dir):
    """Daily till sales against card-processor deposits, with the difference."""
    x = Exports(spark, source_dir)
    return revenue.order_bank_reconciliation(x.lines(), x.ledger())


def sales_by_age_band(spark, source_dir):
    """Customers and spend by age band."""
    return reports.sales_by_age_band(Exports(spark, source_dir).summary())


def revenue_by_segment(spark, source_dir):
    """Customers and spend by value band, tenure band and loyalty status."""
    return reports.revenue_by_segment(Exports(spark, source_dir).summary())


def top_customers(spark, source_dir, k: int = 10):
    """The k customers with the highest total spend."""
    return reports.top_customers(Exports(spark, source_dir).summary(), k)


def retention_flags(spark, source_dir):
    """Repeat-buyer and retained flags per customer."""
    return cust.retention_flags(Exports(spark, source_dir).summary())


def top_cities(spark, source_dir, k: int = 10):
    """The k home cities with the most distinct orders."""
    x = Exports(spark, source_dir)
    return reports.top_cities(x.lines(), x.customers(), k)


def monthly_active_customers(spark, source_dir):
    """Active customers, orders, lines and revenue per month."""
    return reports.monthly_active_customers(Exports(spark, source_dir).lines())


def customer_cohorts(spark, source_dir):
    """Monthly acquisition cohorts and their active customers in later months."""
    return reports.customer_cohorts(Exports(spark, source_dir).lines())


def product_monthly_sales(spark, source_dir):
    """Lines, units, revenue and orders per SKU key and month."""
    return products.product_monthly_sales(Exports(spark, source_dir).lines())


def product_status(spark, source_dir):
    """Active or stale status and revenue rank per priced product."""
    return products.product_status(Exports(spark, source_dir).product_summary())


def social_engagement(spark, source_dir):
    """Monthly engagement per platform with click-through rate."""
    x = Exports(spark, source_dir)
    return mkt.social_engagement(x.facebook(), x.instagram())


def email_performance(spark, source_dir):
    """E-mail delivery, bounce, open, click and click-to-open rates per audience."""
    return mkt.email_performance(Exports(spark, source_dir).campaigns())


def audience_trend(spark, source_dir):
    """Campaign sends, recipients and unsubscribes per audience and month."""
    return mkt.audience_trend(Exports(spark, source_dir).campaigns())


def top_campaigns(spark, source_dir, k: int = 10):
    """The k campaigns with the best open rate."""
    return mkt.top_campaigns(Exports(spark, source_dir).campaigns(), k)


def category_monthly_sales(spark, source_dir):
    """Lines, units, revenue, orders and products per SKU category and month."""
    return products.category_monthly_sales(Exports(spark, source_dir).lines())


def product_price_history(spark, source_dir):
    """Each positive catalogue price per SKU with the dates it was charged."""
    return products.product_price_history(Exports(spark, source_dir).order_details)


def export_lateness(spark, source_dir):
    """Rows per export day and source, with rows arriving more than a week late."""
    x = Exports(spark, source_dir)
    return quality.export_lateness(x.order_details, x.bank_feed)


def campaign_weekday_performance(spark, source_dir):
    """E-mail rates by the weekday of the send date."""
    return mkt.campaign_weekday_performance(Exports(spark, source_dir).campaigns())


def repeat_purchase_interval(spark, source_dir):
    """Gaps between consecutive order dates per loyalty status."""
    x = Exports(spark, source_dir)
    return reports.repeat_purchase_interval(x.lines(), x.customers())


def bank_duplicate_lines(spark, source_dir):
    """Bank lines repeated across statement downloads."""
    return quality.bank_duplicate_lines(Exports(spark, source_dir).bank_feed)


def event_uplift(spark, source_dir):
    """Revenue per event day against the 28 days before each event."""
    x = Exports(spark, source_dir)
    return revenue.event_uplift(x.ledger(), x.events())


# --- approximate ------------------------------------------------------------

def approx_distinct_customers_by_month(spark, source_dir):
    """Estimated distinct customers per month (within 5%)."""
    return sketches.approx_distinct_customers_by_month(Exports(spark, source_dir).lines())


def approx_order_value_quantiles(spark, source_dir):
    """Approximate median, 90th and 99th percentile order value per month."""
    return sketches.approx_order_value_quantiles(Exports(spark, source_dir).lines())


def approx_orders_per_product(spark, source_dir):
    """Estimated distinct orders per SKU key (within 5%)."""
    return sketches.approx_orders_per_product(Exports(spark, source_dir).lines())


def approx_top_products(spark, source_dir):
    """SKU keys holding at least 1% of order lines, with estimated counts."""
    return sketches.approx_top_products(Exports(spark, source_dir).lines())


# --- privacy ----------------------------------------------------------------

def pseudonymize_customers(spark, source_dir, salt: str = privacy.DEFAULT_SALT):
    """Customer dimension with names and e-mails replaced by salted placeholders."""
    return privacy.pseudonymize_customers(Exports(spark, source_dir).customers(), salt)


def mask_columns(spark, source_dir, salt: str | None = None):
    """Orders, ledger and campaigns fit to share: one row per record with its
    ``table_name``, without titles and with coded people, places and labels.
    Without a ``salt`` each run draws a secret one, so codes can't be recomputed."""
    x = Exports(spark, source_dir)
    return _one_table(privacy.mask_columns(orders=x.order_details, ledger=x.ledger(), campaigns=x.email_campaigns,
                                           salt=salt or token_hex(16)))


def randomize_metrics(spark, source_dir, seed: str = "0"):
    """Orders, social days and campaigns with randomised quantities and counts and
    redrawn locations: one row per record with its ``table_name``."""
    x = Exports(spark, source_dir)
    return _one_table(privacy.randomize_metrics(orders=x.order_details, facebook=x.facebook_daily, instagram=x.instagram_daily,
                                                campaigns=x.email_campaigns, seed=seed))


def shareable_warehouse(spark, source_dir, **secrets: str):
    """Write an anonymised copy of the whole warehouse for outsiders; one row per
    shared table with its rows and its total before and after."""
    x = Exports(spark, source_dir)
    return sharing.share_warehouse(spark, {n: getattr(x, n) for n in BRONZE_SOURCES}, refresh.default_store(spark, source_dir),
                                   refresh.new_run_id(), **secrets)


def _one_table(frames: dict[str, DataFrame]) -> DataFrame:
    """The rows of several tables under each other; columns a table lacks are null."""
    named = [df.select(F.lit(name).alias("table_name"), "*") for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


# --- loads and refreshes ----------------------------------------------------
# These write to a warehouse in the shared folder (``spark.checkpoint.dir``)
# and return what they report or what was written, read back.

def _load(spark, source_dir, name):
    """Load one export into the default warehouse and return its bronze rows."""
    store = refresh.default_store(spark, source_dir)
    refresh.load_sources(spark, store, source_dir, [name], refresh.new_run_id())
    return refresh.bronze_table(store, name)


def load_bank_feed(spark, source_dir):
    """Load the bank feed into bronze, quarantining over-long rows; returns the accepted rows."""
    return _load(spark, source_dir, "bank_feed")


def load_order_details(spark, source_dir):
    """Load the order export into bronze, quarantining over-long rows; returns the accepted rows."""
    return _load(spark, source_dir, "order_details")


def load_email_campaigns(spark, source_dir):
    """Load the campaign report into bronze, quarantining over-long rows; returns the accepted rows."""
    return _load(spark, source_dir, "email_campaigns")


def load_facebook_daily(spark, source_dir):
    """Load the Facebook report into bronze; returns its rows."""
    return _load(spark, source_dir, "facebook_daily")


def load_instagram_daily(spark, source_dir):
    """Load the Instagram report into bronze; returns its rows."""
    return _load(spark, source_dir, "instagram_daily")


def written_event_calendar(spark, source_dir):
    """Parse, quarantine and write the events calendar; return the written rows."""
    store = refresh.default_store(spark, source_dir)
    raw = Exports(spark, source_dir).event_calendar
    run_id = refresh.new_run_id()
    store.write(cal.rejected_events(raw), "quarantine", "special_events_calendar", run_id)
    store.write(cal.load_event_calendar(raw), "silver", "special_events_calendar", run_id)
    return store.read("silver", "special_events_calendar")


def bronze_refresh(spark, source_dir):
    """Replace the five bronze tables; one audit row per source."""
    return refresh.bronze_refresh(spark, source_dir, refresh.default_store(spark, source_dir),
                                  refresh.exports_run_id(spark, source_dir))


def _with_bronze(spark, source_dir):
    """The default warehouse, loading bronze first unless the exports are as loaded."""
    store = refresh.default_store(spark, source_dir)
    if not refresh.bronze_is_current(spark, store, source_dir):
        refresh.bronze_refresh(spark, source_dir, store, refresh.exports_run_id(spark, source_dir))
    return store


def _with_silver(spark, source_dir):
    """The default warehouse, building silver (and bronze) first if missing or outdated."""
    store = _with_bronze(spark, source_dir)
    if not refresh.silver_is_current(store):
        refresh.silver_refresh(spark, store)
    return store


def silver_refresh(spark, source_dir):
    """Rebuild the seven silver tables from accepted bronze rows; one audit row per table."""
    return refresh.silver_refresh(spark, _with_bronze(spark, source_dir))


def calendar_refresh(spark, source_dir):
    """Write the events calendar and the date dimension, refusing overlapping events."""
    return refresh.calendar_refresh(spark, source_dir, refresh.default_store(spark, source_dir))


def gold_publish(spark, source_dir):
    """Publish the four reporting views over silver; row count per view."""
    return refresh.gold_publish(spark, _with_silver(spark, source_dir))


def quality_check_run(spark, source_dir):
    """Run the eleven checks over silver, storing their rows; one result row per check."""
    return refresh.quality_check_run(spark, _with_silver(spark, source_dir))


def warehouse_refresh(spark, source_dir, run_id: str | None = None):
    """Full refresh; the run id defaults to one per state of the exports, so
    calling again resumes or, when finished, reports the same tables, and a
    replaced export starts a new run."""
    store = refresh.default_store(spark, source_dir)
    run_id = run_id or refresh.exports_run_id(spark, source_dir)
    return refresh.warehouse_refresh(spark, source_dir, store, run_id)


# --- customers and products over time ------------------------------------------

def customer_history(spark, source_dir):
    """Every version of each customer's record with its period of validity."""
    return cust.customer_history(Exports(spark, source_dir).order_details)


def repurchase_scores(spark, source_dir):
    """How likely each customer is to order again within three months of the cutoff."""
    return cust.repurchase_scores(Exports(spark, source_dir).order_details)


def products_bought_together(spark, source_dir):
    """Pairs of products bought in one order, and how much more often than by chance."""
    return products.products_bought_together(Exports(spark, source_dir).order_details)


def duplicate_customers(spark, source_dir):
    """Which customer numbers belong to one person, by name, e-mail and birth date."""
    return people.same_people(cust.customer_latest_rows(Exports(spark, source_dir).order_details))


def k_anonymous_customers(spark, source_dir):
    """Customer values in which at least five people share each place, decade of birth and status."""
    x = Exports(spark, source_dir)
    return privacy.k_anonymous_customers(x.customers(), cust.customer_order_metrics(x.lines()))


def next_product_offers(spark, source_dir):
    """Three products each customer has not bought yet, going by what other buyers combine."""
    return products.next_product_offers(Exports(spark, source_dir).order_details)


def product_demand_forecast(spark, source_dir):
    """Units each product is expected to sell in the three months from the cutoff, and did sell."""
    return demand.product_demand_forecast(Exports(spark, source_dir).order_details)


def daily_scorecard(spark, source_dir):
    """Revenue, orders, new customers, campaigns and social reach side by side per day."""
    x = Exports(spark, source_dir)
    return scorecard.daily_scorecard(cal.dim_date(spark, x.events()), x.ledger(), x.lines(), cust.customer_first_orders(x.order_details),
                                     x.campaigns(), x.facebook(), x.instagram())


# --- bank lines without copies --------------------------------------------------

def bank_ledger_dedup(spark, source_dir):
    """The revenue ledger with one copy of each bank line, however often it was downloaded."""
    return revenue.revenue_ledger(revenue.distinct_bank_lines(Exports(spark, source_dir).bank_feed))


def monthly_cash_statement(spark, source_dir):
    """What moved the bank balance each month, with a running total."""
    return revenue.monthly_cash_statement(Exports(spark, source_dir).bank_feed)


def revenue_anomalies(spark, source_dir):
    """Days whose revenue is far from normal, seasonal peaks aside."""
    return anomalies.revenue_anomalies(Exports(spark, source_dir).ledger())


# --- streams and upserts ----------------------------------------------------

def stream_revenue_ledger(spark, source_dir):
    """Classify the bank feed as a stream into the revenue ledger; returns the ledger."""
    return streams.revenue_ledger_stream(spark, source_dir)


def stream_order_lines_dedup(spark, source_dir):
    """Ingest order rows as a stream without exact repeats; returns the table."""
    return streams.dedup_order_lines_stream(spark, source_dir)


def stream_revenue_daily(spark, source_dir):
    """Running daily revenue by type from the bank feed as a stream."""
    return streams.revenue_daily_stream(spark, source_dir)


def order_lines_upsert(spark, source_dir):
    """Merge export batches into the current order table; returns it."""
    return streams.order_lines_upsert(spark, source_dir)


def customer_dimension_upsert(spark, source_dir):
    """Keep the customer dimension current batch by batch; returns it."""
    return streams.customer_dimension_upsert(spark, source_dir)
