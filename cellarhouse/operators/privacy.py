"""Data masking before the warehouse is shared.

All transformations are deterministic for a given salt or seed, so repeated
runs give the same masked tables and joins on masked keys keep working. They
obscure values; they do not give a formal privacy guarantee.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarhouse.functions.hashing import bounded_draw, hash_text, salted_digest
from cellarhouse.functions.text import fold
from cellarhouse.operators.customers import CUSTOMER_ORDER_METRICS_SQL, DIM_CUSTOMERS_SQL
from cellarhouse.operators.ranking import global_row_number

DEFAULT_SALT = "warehouse"
PLACEHOLDER_EMAIL_DOMAIN = "@example.invalid"


def pseudonymize_customers(customers: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """Replace names and e-mails with stable salted placeholders.

    Run after the customer dimension is built, since cleaning reads the real
    values. Null names and e-mails stay null.
    """
    h = salted_digest(salt, F.col("cust_num"))
    name = F.when(F.col("cust_full_name").isNotNull(), F.concat(F.lit("Customer "), h))
    email = F.when(F.col("cust_email").isNotNull(),
                   F.concat(F.lit("c"), h, F.lit(PLACEHOLDER_EMAIL_DOMAIN)))
    return customers.withColumn("cust_full_name", name).withColumn("cust_email", email)


def label_codes(df: DataFrame, col: str, prefix: str, salt: str = DEFAULT_SALT) -> Column:
    """A stable code for a text label: prefix plus 8 hex characters of its
    salted digest, computed per row with no lookup table."""
    return F.when(F.col(col).isNotNull(),
                  F.concat(F.lit(prefix), salted_digest(salt, fold(col), 8)))


def mask_columns(orders: DataFrame | None = None, ledger: DataFrame | None = None,
                 campaigns: DataFrame | None = None, salt: str = DEFAULT_SALT) -> dict[str, DataFrame]:
    """Drop free-text titles and recode locations and revenue type labels.

    * campaigns lose ``email_title`` and ``email_subject``;
    * order rows get coded city and state, lose the ZIP, and carry placeholders
      for names and e-mail and only the year of birth;
    * ledger rows get coded revenue type and channel labels, and coded payer names,
      as the type follows from the name.

    Codes are salted digests of the folded label, so equal labels share a
    code across tables and runs.
    """
    out: dict[str, DataFrame] = {}
    if campaigns is not None:
        out["email_campaigns"] = campaigns.drop("email_title", "email_subject")
    if orders is not None:
        masked = orders
        for c, prefix in (("cust_city", "city-"), ("cust_state", "st-")):
            if c in masked.columns:
                masked = masked.withColumn(c, label_codes(masked, c, prefix, salt))
        person = salted_digest(salt, F.col("cust_num"))
        for c, shown in (("cust_first_name", F.lit("Customer")), ("cust_last_name", person),
                         ("cust_email", F.concat(F.lit("c"), person, F.lit(PLACEHOLDER_EMAIL_DOMAIN))),
                         ("cust_birth_date", F.trunc("cust_birth_date", "year"))):
            if c in masked.columns:
                masked = masked.withColumn(c, F.when(F.col(c).isNotNull(), shown))
        out["order_details"] = masked.drop("cust_zip")
    if ledger is not None:
        masked = ledger
        for c, prefix in (("revenue_type", "type-"), ("retail_revenue_source", "channel-"), ("transaction_name", "payer-")):
            if c in masked.columns:
                masked = masked.withColumn(c, label_codes(masked, c, prefix, salt))
        out["revenue_ledger"] = masked
    return out


def jitter_int(col: str, key: Column, seed: str, low_pct: int, high_pct: int,
               floor: int | None = 0) -> Column:
    """Scale an integer by a repeatable factor in [low_pct, high_pct] percent,
    rounded, never below ``floor``; nulls stay null."""
    span = high_pct - low_pct + 1
    pct = bounded_draw(hash_text(F.lit(seed), F.lit(col), key), span) + low_pct
    scaled = F.round(F.col(col) * pct / 100).cast("int")
    if floor is not None:
        scaled = F.greatest(scaled, F.lit(floor))
    return F.when(F.col(col).isNotNull(), scaled)


# Quantities below this are moved by up to SMALL_SHIFT units instead of by a percentage.
SMALL_QUANTITY, SMALL_SHIFT = 5, 2


def randomize_metrics(orders: DataFrame | None = None, facebook: DataFrame | None = None,
                      instagram: DataFrame | None = None, campaigns: DataFrame | None = None,
                      seed: str = "0", low_pct: int = 80, high_pct: int = 120) -> dict[str, DataFrame]:
    """Randomise quantities and engagement counts within ``low_pct``..``high_pct``
    percent of their value (small quantities within two units) and redraw customer
    locations from a pool.

    Locations are redrawn from all (city, state, ZIP) triples in the data, see
    :func:`redraw_locations`. Quantity signs are kept (returns stay negative),
    and the amounts follow the new quantity.
    """
    out: dict[str, DataFrame] = {}
    if orders is not None:
        key = hash_text(F.col("order_num"), F.col("prod_SKU"), F.col("exported_at"))
        qty = F.col("quantity")
        span = high_pct - low_pct + 1
        pct = bounded_draw(hash_text(F.lit(seed), F.lit("quantity"), key), span) + low_pct
        # A percentage would leave a few units as they are, so these are drawn from
        # all whole numbers close by. The sign is kept, and nothing becomes zero.
        units = F.abs(qty)
        least = F.greatest(units - SMALL_SHIFT, F.lit(1))
        close_by = least + F.pmod(bounded_draw(hash_text(F.lit(seed), F.lit("units"), key), 60), units + SMALL_SHIFT - least + 1)
        drawn = F.when(units < SMALL_QUANTITY, close_by).otherwise(F.round(units * pct / 100))
        scaled = F.when(qty == 0, qty).otherwise((F.signum(qty) * drawn).cast("int"))
        # Amounts follow, or the true quantity could be had by dividing by the price.
        share = F.when(qty != 0, scaled / qty)
        amounts = {c: F.coalesce((F.col(c) * share).cast("decimal(12,2)"), F.col(c))
                   for c in ("order_taxes", "order_subtotal", "order_total", "prod_item_discount")}
        randomized = orders.withColumns({"quantity": scaled, **amounts})
        out["order_details"] = redraw_locations(randomized, seed)
    for name, df, date_col in (("facebook_daily", facebook, "facebook_date"),
                               ("instagram_daily", instagram, "instagram_date")):
        if df is None:
            continue
        key = F.col(date_col).cast("string")
        for c in df.columns[1:]:
            df = df.withColumn(c, jitter_int(c, key, seed, low_pct, high_pct))
        out[name] = df
    if campaigns is not None:
        key = F.col("unique_id")
        df = campaigns
        for c in ("times_forwarded", "forwarded_opens", "total_opens", "total_clicks",
                  "abuse_complaints", "times_liked_on_facebook"):
            df = df.withColumn(c, jitter_int(c, key, seed, low_pct, high_pct))
        out["email_campaigns"] = df
    return out


def redraw_locations(orders: DataFrame, seed: str = "0") -> DataFrame:
    """Give each row the (city, state, ZIP) of another place in the data.

    All distinct triples are numbered without gathering them in one task. Each
    customer has a seeded step from the number of their own triple to the new
    one, never a whole round, so nobody keeps their place (unless there is only
    one) and rows of a customer from one place move together. Rows without a
    customer number take their step from the order number.
    """
    place = ["cust_city", "cust_state", "cust_zip"]
    pool = global_row_number(orders.select(*place).distinct(), [F.col(c) for c in place], "_number").checkpoint()  # used three times
    count = pool.count()
    own = pool.select(*[F.col(c).alias(f"_{c}") for c in place], "_number")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place])
    step = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("cust_num", "order_num")), F.lit(max(count - 1, 1))) + 1
    moved = orders.join(own, same).withColumn("_new", (F.pmod(F.col("_number") - 1 + step, F.lit(max(count, 1))) + 1).cast("int"))
    new = pool.select(F.col("_number").alias("_new"), F.struct(*place).alias("_place"))
    return (moved.join(new, "_new").withColumns({c: F.col("_place")[c] for c in place}).select(*orders.columns))


def k_anonymous_customers(customers: DataFrame, metrics: DataFrame, k: int = 5) -> DataFrame:
    """Order counts and spend per customer without a number, each with a place, decade
    of birth and status that at least ``k`` released customers share.

    Customers in large groups keep their full ZIP; the rest are tried with its first
    three characters, with the state, and with the state alone. Those still in
    smaller groups are left out. All groups are formed from the counts of customers
    per distinct combination, which are bounded by geography.
    """
    traits = ["_zip", "_state", "_decade", "_status"]
    people = customers.select("cust_num", F.col("cust_zip").cast("string").alias("_zip"), fold("cust_state").alias("_state"),
                              (F.floor(F.year("cust_birth_date") / 10) * 10).cast("int").alias("_decade"), fold("cust_status").alias("_status"))
    area, nothing = F.substring("_zip", 1, 3), F.lit(None)
    groups = people.groupBy(*traits).agg(F.count(F.lit(1)).alias("_n")).withColumn("_shown", F.lit(None).cast(
        "struct<level: int, place: string, birth_decade: int, cust_status: string>"))
    for level, (place, decade, status) in enumerate([("_zip", "_decade", "_status"), (area, "_decade", "_status"),
                                                     ("_state", "_decade", "_status"), ("_state", nothing, nothing)], 1):
        shown = F.struct(F.lit(level).alias("level"), (F.col(place) if isinstance(place, str) else place).alias("place"),
                         (F.col(decade) if isinstance(decade, str) else decade.cast("int")).alias("birth_decade"),
                         (F.col(status) if isinstance(status, str) else status.cast("string")).alias("cust_status"))
        waiting = F.sum(F.when(F.col("_shown").isNull(), F.col("_n"))).over(Window.partitionBy(shown))
        groups = groups.withColumn("_waiting", waiting).withColumn("_shown", F.coalesce("_shown", F.when(F.col("_waiting") >= k, shown)))
    released = groups.where(F.col("_shown").isNotNull()).select(*[F.col(c).alias(f"{c}_of") for c in traits], "_shown")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in traits])
    return (people.join(released, same).join(metrics, "cust_num")
            .select("_shown.*", "cust_total_orders", "cust_total_spend"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

PSEUDONYMIZE_CUSTOMERS_SQL = f"""
SELECT cust_num, cust_status,
       CASE WHEN cust_full_name IS NOT NULL
            THEN 'Customer ' || substr(sha256('warehouse:' || CAST(cust_num AS VARCHAR)), 1, 12) END
         AS cust_full_name,
       cust_birth_date, active_since,
       CASE WHEN cust_email IS NOT NULL
            THEN 'c' || substr(sha256('warehouse:' || CAST(cust_num AS VARCHAR)), 1, 12) || '@example.invalid' END
         AS cust_email,
       cust_city, cust_state, cust_zip, last_order_date, cust_tenure_days, data_quality_flag
FROM ({DIM_CUSTOMERS_SQL})
"""

K_ANONYMOUS_CUSTOMERS_SQL = f"""
WITH people AS (
  SELECT c.cust_num, CAST(cust_zip AS VARCHAR) AS zip, upper(rtrim(cust_state, ' ')) AS state,
         CAST(year(cust_birth_date) // 10 * 10 AS INTEGER) AS decade, upper(rtrim(cust_status, ' ')) AS status,
         cust_total_orders, cust_total_spend
  FROM ({DIM_CUSTOMERS_SQL}) c JOIN ({CUSTOMER_ORDER_METRICS_SQL}) m USING (cust_num)),
one AS (SELECT *, count(*) OVER (PARTITION BY zip, decade, status) AS n FROM people),
two AS (SELECT *, count(*) OVER (PARTITION BY left(zip, 3), decade, status) AS n2 FROM one WHERE n < 5),
three AS (SELECT *, count(*) OVER (PARTITION BY state, decade, status) AS n3 FROM two WHERE n2 < 5),
four AS (SELECT *, count(*) OVER (PARTITION BY state) AS n4 FROM three WHERE n3 < 5)
SELECT 1 AS level, zip AS place, decade AS birth_decade, status AS cust_status, cust_total_orders, cust_total_spend FROM one WHERE n >= 5
UNION ALL SELECT 2, left(zip, 3), decade, status, cust_total_orders, cust_total_spend FROM two WHERE n2 >= 5
UNION ALL SELECT 3, state, decade, status, cust_total_orders, cust_total_spend FROM three WHERE n3 >= 5
UNION ALL SELECT 4, state, NULL, NULL, cust_total_orders, cust_total_spend FROM four WHERE n4 >= 5
"""
