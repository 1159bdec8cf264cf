"""Product dimension and product marts.

Product work aggregates order lines per SKU key before anything meets the
product dimension, so joins see one row per product rather than every line,
and a best-selling SKU is combined map-side instead of landing whole on one
reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarhouse.functions.calendar import month_start
from cellarhouse.functions.text import sku_category, sku_key
from cellarhouse.operators.customers import DIM_PRODUCTS_SQL, exact_mean_sql
from cellarhouse.operators.ranking import global_row_number

DEFAULT_STATUS_AS_OF = dt.date(2026, 8, 1)
ACTIVE_PRODUCT_MONTHS = 12


def dim_products(raw_orders: DataFrame) -> DataFrame:
    """Latest positive catalogue price per SKU key.

    The price filter runs before picking the newest row, so a newer row with a
    null or zero price never displaces an older positive one; SKUs that never
    have a positive price are absent.
    """
    priced = raw_orders.where(F.col("prod_SKU").isNotNull() & (F.col("prod_retail_price") > 0))
    newest = (priced.groupBy(sku_key("prod_SKU").alias("prod_SKU"))
              .agg(F.max(F.struct("order_date", "order_num", "exported_at",
                                  "prod_retail_price")).alias("r")))
    return newest.select("prod_SKU", F.col("r.prod_retail_price").alias("prod_retail_price"))


def product_line_totals(lines: DataFrame) -> DataFrame:
    """Per SKU key: the aggregates behind the product summary."""
    return (lines.where(F.col("prod_SKU").isNotNull())
            .groupBy(sku_key("prod_SKU").alias("prod_SKU"))
            .agg(F.avg("order_subtotal").alias("avg_sales_price"),
                 F.sum("quantity").alias("total_prod_quantity"),
                 F.countDistinct("order_num").alias("orders_with_product"),
                 F.sum("order_total").alias("total_prod_revenue"),
                 F.sum("prod_item_discount").alias("total_prod_discount"),
                 F.avg("prod_item_discount").alias("avg_prod_discount"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def product_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per priced product: price, mean line subtotal, units, orders, revenue,
    discounts and first and last sale date. Unpriced SKUs are left out."""
    totals = product_line_totals(lines)
    return (totals.join(products.select("prod_SKU", F.col("prod_retail_price").alias("retail_price")),
                        "prod_SKU", "inner")
            .select("prod_SKU", "retail_price", "avg_sales_price",
                    F.col("total_prod_quantity").cast("bigint").alias("total_prod_quantity"),
                    "orders_with_product", "total_prod_revenue", "total_prod_discount",
                    "avg_prod_discount", "first_order_date", "last_order_date"))


def product_status(summary: DataFrame, as_of: dt.date = DEFAULT_STATUS_AS_OF,
                   months: int = ACTIVE_PRODUCT_MONTHS) -> DataFrame:
    """'Active' if sold within ``months`` of ``as_of``, else 'Stale', with a
    revenue rank over all products (ties by SKU)."""
    cutoff = F.add_months(F.lit(as_of).cast("date"), -months)
    status = F.when(F.col("last_order_date") >= cutoff, "Active").otherwise("Stale")
    base = summary.select("prod_SKU", "total_prod_revenue", "last_order_date",
                          status.alias("product_status"))
    ranked = global_row_number(base, [F.col("total_prod_revenue").desc_nulls_last(),
                                      F.col("prod_SKU").asc_nulls_last()], "revenue_rank")
    return ranked.select("prod_SKU", "total_prod_revenue", "last_order_date",
                         "product_status", "revenue_rank")


def product_monthly_sales(lines: DataFrame) -> DataFrame:
    """Units, revenue, lines and distinct orders per SKU key and month,
    unpriced products included."""
    dated = lines.where(F.col("prod_SKU").isNotNull() & F.col("order_date").isNotNull())
    return (dated.groupBy(sku_key("prod_SKU").alias("prod_SKU"),
                          month_start("order_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("order_total").alias("revenue"),
                 F.countDistinct("order_num").alias("orders")))


def category_monthly_sales(lines: DataFrame) -> DataFrame:
    """Lines, units, revenue, distinct orders and distinct products per SKU
    category code and month (lines without a SKU or date left out). Lines are
    folded to one row per order and product before the two distinct counts."""
    dated = lines.where(F.col("prod_SKU").isNotNull() & F.col("order_date").isNotNull())
    return (dated.groupBy(sku_category("prod_SKU").alias("category"), month_start("order_date").alias("month_start"),
                          "order_num", sku_key("prod_SKU").alias("_sku"))
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_quantity"), F.sum("order_total").alias("_revenue"))
            .groupBy("category", "month_start")
            .agg(F.sum("_lines").alias("lines"),
                 F.sum("_quantity").cast("bigint").alias("quantity"),
                 F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
                 F.countDistinct("order_num").alias("orders"),
                 F.countDistinct("_sku").alias("products")))


def product_price_history(raw_orders: DataFrame) -> DataFrame:
    """Each positive catalogue price of each SKU key with the first and last
    order date it was charged on and its number of lines, to see when prices
    changed. Lines with no order date still count toward ``lines``."""
    priced = raw_orders.where(F.col("prod_SKU").isNotNull() & (F.col("prod_retail_price") > 0))
    return (priced.groupBy(sku_key("prod_SKU").alias("prod_SKU"), "prod_retail_price")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count(F.lit(1)).alias("lines")))


# An order's products are compared in blocks of this many; each block of a larger order by its own task.
BASKET_BLOCK = 50


def products_bought_together(lines: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products that at least one order contains together, and their lift:
    how much more often than by chance.

    Each order's distinct products are gathered in one row, which is all that is shuffled
    before the pairs are counted. An order of many products is cut into blocks of
    products; each block meets the whole order in a task of its own.
    """
    sales = (lines.where(F.col("order_num").isNotNull() & F.col("prod_SKU").isNotNull() & (F.col("quantity") > 0))
             .select("order_num", sku_key("prod_SKU").alias("product")))
    baskets = sales.groupBy("order_num").agg(F.array_sort(F.collect_set("product")).alias("products"))
    size = F.size("products")
    small = baskets.where(size <= block).select("order_num", "products", F.lit(0).alias("first"))
    large = (baskets.where(size > block).select("order_num", "products", F.explode(F.sequence(F.lit(0), size - 1, F.lit(block))).alias("first"))
             .repartition("order_num", "first"))
    firsts = small.union(large).select("products", "first", F.posexplode(F.slice("products", F.col("first") + 1, F.lit(block))).alias("place", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.slice("products", F.col("first") + F.col("place") + 2, size)).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: sold.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    orders = sales.select("order_num").distinct().count()
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))
    return (pairs.join(of("a"), "product_a").join(of("b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def next_product_offers(lines: DataFrame, offers: int = 3, companions: int = 10) -> DataFrame:
    """Up to ``offers`` products each customer has not bought yet, scored by how many
    orders combine them with products the customer has bought.

    Only a product's ``companions`` most frequent companions count, of those bought with
    it more often than by chance. So a customer's candidates grow with the products they
    bought and not with the pairs of products. A product's companions travel as one list
    and are taken apart where all of a customer's products have met. The merge join leaves
    equal lists side by side, so that they take little room in the shuffle.
    """
    pairs = products_bought_together(lines).where("lift > 1")
    both = pairs.select("product_a", "product_b", "orders_together").union(pairs.select("product_b", "product_a", "orders_together"))
    closest = Window.partitionBy("product").orderBy(F.desc("orders_together"), "companion")
    near = (both.toDF("product", "companion", "orders_together").withColumn("_rank", F.row_number().over(closest))
            .where(F.col("_rank") <= companions)
            .groupBy("product").agg(F.collect_list(F.struct("companion", "orders_together")).alias("near")))
    bought = (lines.where(F.col("cust_num").isNotNull() & F.col("prod_SKU").isNotNull() & (F.col("quantity") > 0))
              .select("cust_num", sku_key("prod_SKU").alias("product")).distinct())
    # As many tasks as configured: the lists take far more room once they are apart than their bytes suggest.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = bought.join(near.hint("merge"), "product").repartition(tasks, "cust_num")
    # The bought product itself goes along without a count, to be left out of the offers.
    itself = F.array(F.struct(F.col("product").alias("companion"), F.lit(None).cast("bigint").alias("orders_together")))
    new = (met.select("cust_num", F.inline(F.concat("near", itself))).groupBy("cust_num", "companion")
           .agg(F.sum("orders_together").alias("score"), F.count_if(F.col("orders_together").isNull()).alias("_bought"))
           .where(F.col("_bought") == 0))
    best = Window.partitionBy("cust_num").orderBy(F.desc("score"), "companion")
    return (new.withColumn("offer_rank", F.row_number().over(best)).where(F.col("offer_rank") <= offers)
            .select("cust_num", "offer_rank", F.col("companion").alias("prod_SKU"), "score"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

PRODUCT_SUMMARY_SQL = f"""
WITH products AS ({DIM_PRODUCTS_SQL})
SELECT p.prod_SKU, p.prod_retail_price AS retail_price,
       {exact_mean_sql("o.order_subtotal")} AS avg_sales_price,
       CAST(sum(o.quantity) AS BIGINT) AS total_prod_quantity,
       count(DISTINCT o.order_num) AS orders_with_product,
       CAST(sum(o.order_total) AS DECIMAL(22,2)) AS total_prod_revenue,
       CAST(sum(o.prod_item_discount) AS DECIMAL(22,2)) AS total_prod_discount,
       {exact_mean_sql("o.prod_item_discount")} AS avg_prod_discount,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM order_details o JOIN products p ON upper(rtrim(o.prod_SKU)) = p.prod_SKU
GROUP BY p.prod_SKU, p.prod_retail_price
"""

PRODUCT_STATUS_SQL = f"""
WITH s AS ({PRODUCT_SUMMARY_SQL})
SELECT prod_SKU, total_prod_revenue, last_order_date,
       CASE WHEN last_order_date >= DATE '2025-08-01' THEN 'Active' ELSE 'Stale' END AS product_status,
       CAST(row_number() OVER (ORDER BY total_prod_revenue DESC NULLS LAST, prod_SKU ASC) AS INTEGER)
           AS revenue_rank
FROM s
"""

PRODUCT_MONTHLY_SALES_SQL = """
SELECT upper(rtrim(prod_SKU)) AS prod_SKU, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue, count(DISTINCT order_num) AS orders
FROM order_details WHERE prod_SKU IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_PRICE_HISTORY_SQL = """
SELECT upper(rtrim(prod_SKU)) AS prod_SKU, prod_retail_price, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(*) AS lines
FROM order_details WHERE prod_SKU IS NOT NULL AND prod_retail_price > 0
GROUP BY 1, 2
"""

CATEGORY_MONTHLY_SALES_SQL = """
SELECT nullif(regexp_extract(upper(rtrim(prod_SKU)), '^([A-Z]+)', 1), '') AS category,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(order_total) AS DECIMAL(22,2)) AS revenue, count(DISTINCT order_num) AS orders,
       count(DISTINCT upper(rtrim(prod_SKU))) AS products
FROM order_details WHERE prod_SKU IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_num, upper(rtrim(prod_SKU, ' ')) AS product
  FROM order_details WHERE order_num IS NOT NULL AND prod_SKU IS NOT NULL AND quantity > 0),
sold AS (SELECT product, count(*) AS n FROM baskets GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.order_num = b.order_num AND a.product < b.product GROUP BY a.product, b.product)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       p.n * (SELECT count(DISTINCT order_num) FROM baskets)::DOUBLE / (a.n * b.n) AS lift
FROM pairs p JOIN sold a ON a.product = product_a JOIN sold b ON b.product = product_b
"""

NEXT_PRODUCT_OFFERS_SQL = f"""
WITH pairs AS (SELECT * FROM ({PRODUCTS_BOUGHT_TOGETHER_SQL}) WHERE lift > 1),
near AS (
  SELECT * FROM (SELECT product_a AS product, product_b AS companion, orders_together AS n FROM pairs
                 UNION ALL SELECT product_b, product_a, orders_together FROM pairs)
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY n DESC, companion) <= 10),
bought AS (SELECT DISTINCT cust_num, upper(rtrim(prod_SKU, ' ')) AS product FROM order_details
           WHERE cust_num IS NOT NULL AND prod_SKU IS NOT NULL AND quantity > 0),
scores AS (SELECT cust_num, companion, CAST(sum(n) AS BIGINT) AS score FROM bought JOIN near USING (product)
           WHERE (cust_num, companion) NOT IN (SELECT (cust_num, product) FROM bought) GROUP BY 1, 2)
SELECT cust_num, row_number() OVER (PARTITION BY cust_num ORDER BY score DESC, companion) AS offer_rank, companion AS prod_SKU, score
FROM scores QUALIFY offer_rank <= 3
"""
