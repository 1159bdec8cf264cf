"""A copy of the warehouse for outsiders: anonymised, complete and still fit for reports.

The six tables are written into one folder, checked there for names, e-mails and
payers of the original, and published together by one marker. A copy that fails
the check is deleted, and the one published before stays current.
"""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarhouse.functions.text import fold
from cellarhouse.operators import customers as cust
from cellarhouse.operators import marketing as mkt
from cellarhouse.operators import privacy, revenue
from cellarhouse.plans.refresh import run_concurrently
from cellarhouse.session import join_path
from cellarhouse.sources.store import TableStore, now

# What each table's totals are taken of; customers have no amounts.
TOTALS = {"customers": None, "order_lines": "quantity", "revenue_ledger": "transaction_amount", "facebook_clean": "facebook_reach",
          "instagram_clean": "instagram_reach", "campaign_clean": "total_recipients"}
# Text columns that hold labels from a fixed set, times or redrawn places. A person
# may share a name with one of these, so they aren't searched for names.
LABELS = {"cust_status", "cust_city", "data_quality_flag", "bank_transaction", "transaction_type", "revenue_type",
          "retail_revenue_source", "send_time", "send_weekday"}
SHARING_REPORT = "table_name string, row_count bigint, original_total decimal(32,2), shared_total decimal(32,2)"


class PersonalDataLeft(ValueError):
    """A table meant for outsiders still holds a name, e-mail or payer of the original."""


def shared_tables(exports: dict[str, DataFrame], salt: str = privacy.DEFAULT_SALT, label_salt: str | None = None,
                  seed: str = "0") -> dict[str, DataFrame]:
    """The anonymised tables. ``salt`` makes the customers' placeholders, ``label_salt``
    the codes of payers and revenue types (by default a secret one that is not
    kept), ``seed`` the changed amounts, quantities and places."""
    orders = exports["order_details"]
    drawn = privacy.randomize_metrics(orders, exports["facebook_daily"], exports["instagram_daily"], exports["email_campaigns"], seed=seed)
    # A customer who has moved is drawn several places; the newest row's counts.
    city = (drawn["order_details"].where("cust_num is not null").groupBy("cust_num")
            .agg(F.max(F.struct(*cust.RECENCY_KEYS, "cust_city"))["cust_city"].alias("cust_city")))
    people = privacy.pseudonymize_customers(cust.dim_customers(orders), salt)
    amounts = revenue.perturb_amounts(revenue.revenue_ledger(exports["bank_feed"]), seed).drop("perturb_k")
    return {
        "customers": people.drop("cust_birth_date", "cust_city", "cust_state", "cust_zip").join(city, "cust_num"),
        "order_lines": cust.order_lines(drawn["order_details"]),
        "revenue_ledger": privacy.mask_columns(ledger=amounts, salt=label_salt or token_hex(16))["revenue_ledger"],
        "facebook_clean": mkt.facebook_clean(drawn["facebook_daily"]),
        "instagram_clean": mkt.instagram_clean(drawn["instagram_daily"]),
        "campaign_clean": mkt.campaign_clean(drawn["email_campaigns"]),
    }


def personal_texts(exports: dict[str, DataFrame]) -> DataFrame:
    """``text``: customer names, e-mails and payer names of the originals, folded."""
    people = exports["order_details"].select(F.explode(F.array(
        fold(F.concat_ws(" ", "cust_first_name", "cust_last_name")), fold("cust_email"))).alias("text"))
    payers = exports["bank_feed"].select(fold("bank_transaction_name").alias("text"))
    return people.union(payers).where("trim(text) != ''").distinct()


def texts_left(tables: dict[str, DataFrame], personal: DataFrame) -> DataFrame:
    """``table_name`` and ``text`` of every personal text that is still in ``tables``."""
    found = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in LABELS]
        if columns:
            found.append(df.select(F.lit(name).alias("table_name"), F.explode(F.array(*[fold(c) for c in columns])).alias("text")).distinct())
    return reduce(DataFrame.union, found).join(personal, "text", "left_semi")


def _measured(tables: dict[str, DataFrame]) -> dict[str, tuple]:
    """Rows and total of each table, in one job."""
    rows = []
    for name, df in tables.items():
        total = F.coalesce(F.sum(TOTALS[name]), F.lit(0)) if TOTALS[name] else F.lit(None)
        rows.append(df.agg(F.count(F.lit(1)).alias("n"), total.cast("decimal(32,2)").alias("total")).select(F.lit(name).alias("name"), "n", "total"))
    return {r["name"]: (r["n"], r["total"]) for r in reduce(DataFrame.union, rows).collect()}


def share_warehouse(spark: SparkSession, exports: dict[str, DataFrame], store: TableStore, run_id: str, **secrets: str) -> DataFrame:
    """Write and publish the shared copy; one row per table with its rows and the
    totals before and after. :func:`shared_copy` finds it. ``secrets`` are the
    salts and the seed of :func:`shared_tables`, and stand in no table."""
    started, folder = now(), store.new_version("shared", "warehouse")
    tables = shared_tables(exports, **secrets)

    def write(name: str) -> dict:
        tables[name].write.parquet(join_path(folder, name))
        return {}

    try:
        for result in run_concurrently({n: (lambda n=n: write(n)) for n in tables}).values():
            if "_exc" in result:
                raise result["_exc"]
        written = {n: spark.read.parquet(join_path(folder, n)) for n in tables}
        left = texts_left(written, personal_texts(exports)).groupBy("table_name").count().collect()
        if left:
            raise PersonalDataLeft(", ".join(f"{r['table_name']}: {r['count']} texts" for r in left))
    except Exception:
        store.discard(folder)
        raise
    store.commit(folder)
    after = _measured(written)
    before = _measured({"order_lines": exports["order_details"], "revenue_ledger": revenue.revenue_ledger(exports["bank_feed"]),
                        "facebook_clean": exports["facebook_daily"], "instagram_clean": exports["instagram_daily"],
                        "campaign_clean": exports["email_campaigns"]})
    store.record([{"run_id": run_id, "step": "share", "layer": "shared", "table_name": n, "rows_written": rows, "status": "succeeded",
                   "started_at": started, "ended_at": now()} for n, (rows, _) in after.items()])
    return spark.createDataFrame([(n, rows, before.get(n, (0, None))[1], total) for n, (rows, total) in after.items()], SHARING_REPORT)


def shared_copy(store: TableStore) -> dict[str, DataFrame]:
    """The tables of the copy published last."""
    folder = store.current("shared", "warehouse")
    if folder is None:
        raise FileNotFoundError(f"no shared copy under {store.root}")
    return {name: store.spark.read.parquet(join_path(folder, name)) for name in TOTALS}
