"""Reporting views that outlive the session that published them.

A view is a query over catalog tables, and each catalog table points at the
newest committed version of a silver table. A refresh moves these pointers, so a
view published once shows the new rows to every later session. A session that has
read a table before keeps its version until ``REFRESH TABLE``; the files of older
versions stay.

With a metastore the catalog is shared by all applications; without one it lasts
as long as the application.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cellarhouse.functions.segments import ACTIVE_MONTHS, AT_RISK_MONTHS, LTV_BANDS, NO_SPEND
from cellarhouse.operators.marketing import METRICS
from cellarhouse.operators.revenue import REPORT_END, REPORT_START
from cellarhouse.session import state_tag
from cellarhouse.sources.store import TableStore

_SOCIAL_COLUMNS = ["facebook_date AS dates", *[f"facebook_{m}" for m in METRICS], "instagram_interactions", "instagram_follows",
                   "instagram_link_clicks", "instagram_reach", "instagram_visits",
                   *[f"facebook_{m} + instagram_{m} AS total_{m}" for m in METRICS]]
_LTV_CASE = " ".join(f"WHEN cust_total_spend >= {low}{f' AND cust_total_spend <= {high}' if high else ''} THEN '{label}'" for label, low, high in LTV_BANDS)

# Queries over the silver tables of the database {db}.
VIEWS = {
    "vw_revenue_daily": f"""
SELECT transaction_date, revenue_type, sum(transaction_amount) AS total_revenue
FROM {{db}}.revenue_ledger
WHERE transaction_date BETWEEN DATE'{REPORT_START}' AND DATE'{REPORT_END}'
GROUP BY transaction_date, revenue_type""",
    # One row per day and platform, so a single task can number them.
    "fact_sm_data": f"""
SELECT CAST(row_number() OVER (ORDER BY struct(*)) AS int) AS unique_id, *
FROM (SELECT {", ".join(_SOCIAL_COLUMNS)}
      FROM {{db}}.facebook_clean LEFT JOIN {{db}}.instagram_clean ON facebook_date = instagram_date)""",
    "vw_prod_summary": """
SELECT p.prod_SKU, p.prod_retail_price AS retail_price, avg_sales_price, total_prod_quantity, orders_with_product,
       total_prod_revenue, total_prod_discount, avg_prod_discount, first_order_date, last_order_date
FROM {db}.dim_products p
JOIN (SELECT upper(rtrim(prod_SKU)) AS sku, avg(order_subtotal) AS avg_sales_price, CAST(sum(quantity) AS bigint) AS total_prod_quantity,
             count(DISTINCT order_num) AS orders_with_product, sum(order_total) AS total_prod_revenue,
             sum(prod_item_discount) AS total_prod_discount, avg(prod_item_discount) AS avg_prod_discount,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM {db}.order_lines WHERE prod_SKU IS NOT NULL GROUP BY upper(rtrim(prod_SKU))) ON sku = p.prod_SKU""",
    # The clock is read when the view is queried.
    "vw_cust_summary": f"""
WITH metrics AS (
  SELECT cust_num, count(DISTINCT order_num) AS cust_total_orders, sum(order_total) AS cust_total_spend,
         avg(order_total) AS cust_avg_spend_per_order, min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM {{db}}.order_lines WHERE cust_num IS NOT NULL GROUP BY cust_num),
bought AS (
  SELECT cust_num, upper(rtrim(prod_SKU)) AS sku, count(*) AS n
  FROM {{db}}.order_lines WHERE cust_num IS NOT NULL GROUP BY cust_num, upper(rtrim(prod_SKU))),
priced AS (
  SELECT cust_num, p.prod_SKU AS product, sum(n) AS n
  FROM bought LEFT JOIN {{db}}.dim_products p ON sku = p.prod_SKU GROUP BY cust_num, p.prod_SKU),
favourite AS (
  SELECT cust_num, min(struct(-n AS fewest, product IS NULL AS unpriced, product)).product AS cust_top_product
  FROM priced GROUP BY cust_num)
SELECT c.cust_num, cust_status, cust_full_name, cust_birth_date, cust_zip, cust_total_orders, cust_total_spend,
       cust_avg_spend_per_order, first_order_date, m.last_order_date, cust_tenure_days,
       CASE {_LTV_CASE} ELSE '{NO_SPEND}' END AS cust_ltv_bucket,
       CASE WHEN CAST(m.last_order_date AS timestamp_ntz) >= timestampadd(MONTH, -{ACTIVE_MONTHS}, localtimestamp()) THEN 'Active'
            WHEN CAST(m.last_order_date AS timestamp_ntz) >= timestampadd(MONTH, -{AT_RISK_MONTHS}, localtimestamp()) THEN 'At Risk'
            ELSE 'Dormant' END AS cust_engagement_status,
       cust_top_product
FROM {{db}}.dim_customers c LEFT JOIN metrics m ON m.cust_num = c.cust_num LEFT JOIN favourite f ON f.cust_num = c.cust_num""",
}
VIEW_TABLES = ["revenue_ledger", "facebook_clean", "instagram_clean", "order_lines", "dim_products", "dim_customers"]


def silver_database(store: TableStore) -> str:
    """Catalog database for the silver tables of one warehouse."""
    return f"silver_{state_tag(store.root)}"


def point_tables(spark: SparkSession, store: TableStore) -> None:
    """Let the catalog's tables show the newest committed silver versions.

    They are moved one after another; each shows one whole version at any time. A
    table whose columns changed is declared anew, which touches no data.
    """
    database = silver_database(store)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in VIEW_TABLES:
        table, path = f"{database}.{name}", (store.current("silver", name) or "").replace("'", r"\'")
        if not path:
            raise FileNotFoundError(f"no committed version of silver.{name} under {store.root}")
        known = spark.catalog.tableExists(table)
        if known and spark.table(table).schema != store.read("silver", name).schema:
            spark.sql(f"DROP TABLE {table}")
            known = False
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'" if known else f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        spark.catalog.refreshTable(table)


def is_published(spark: SparkSession, store: TableStore) -> bool:
    """Whether views were published over this warehouse."""
    return spark.catalog.databaseExists(silver_database(store))


def publish(spark: SparkSession, store: TableStore) -> list[str]:
    """Create or replace the reporting views in the current database."""
    point_tables(spark, store)
    for name, query in VIEWS.items():
        spark.catalog.dropTempView(name)  # a session's own view would hide the published one
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(db=silver_database(store))}")
    return list(VIEWS)
