"""Warehouse refresh jobs: bronze, silver, calendar, gold and checks.

Each job validates its input before replacing anything, writes every table
as a new committed version (see :mod:`cellarhouse.sources.store`), appends one
audit row per table and, on failure, records the failure and raises while the
earlier table stays current.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarhouse.functions.segments import wall_clock
from cellarhouse.operators import calendar as cal
from cellarhouse.operators import customers as cust
from cellarhouse.operators import marketing as mkt
from cellarhouse.operators import products, quality, revenue
from cellarhouse.plans import views
from cellarhouse.session import file_signature, join_path, source_path, state_tag, workspace
from cellarhouse.sources.exports import (QUARANTINED, REJECT_REASON, mark_rejects,
                                         read_export)
from cellarhouse.sources.schemas import BRONZE_SOURCES, SCHEMAS, TEXT_LIMITS
from cellarhouse.sources.store import TableStore, now

# Independent tables are written as concurrent Spark jobs so small tables do
# not leave the cluster idle while a large one finishes.
MAX_CONCURRENT_WRITES = 8

# Each silver table, the export it is built from and how.
SILVER = {
    "order_lines": ("order_details", cust.order_lines),
    "dim_customers": ("order_details", cust.dim_customers),
    "dim_products": ("order_details", products.dim_products),
    "revenue_ledger": ("bank_feed", revenue.revenue_ledger),
    "facebook_clean": ("facebook_daily", mkt.facebook_clean),
    "instagram_clean": ("instagram_daily", mkt.instagram_clean),
    "campaign_clean": ("email_campaigns", mkt.campaign_clean),
}
SILVER_TABLES = list(SILVER)


def default_store(spark: SparkSession, source_dir: str) -> TableStore:
    """A warehouse root in the shared folder, one per source folder."""
    return TableStore(spark, join_path(workspace(spark), "warehouse", state_tag(source_dir)))


def new_run_id() -> str:
    """A run id from the current UTC time."""
    return now().strftime("%Y%m%dT%H%M%S%f")


def exports_run_id(spark: SparkSession, source_dir: str) -> str:
    """A run id that stays the same until an export is replaced."""
    files = [file_signature(spark, source_path(spark, source_dir, n)) for n in SCHEMAS]
    return "run-" + state_tag(source_dir, *files)


def bronze_is_current(spark: SparkSession, store: TableStore, source_dir: str) -> bool:
    """Whether all bronze tables were loaded from the exports as they are now."""
    loaded = store.audit().where((F.col("run_id") == exports_run_id(spark, source_dir)) & (F.col("layer") == "bronze")
                                 & (F.col("status") == "succeeded"))
    return loaded.select("table_name").distinct().count() >= len(BRONZE_SOURCES)


def silver_is_current(store: TableStore) -> bool:
    """Whether every silver table was written after the last bronze load."""
    version = lambda layer, name: (store.current(layer, name) or "").rpartition("/")[2]
    return min(version("silver", n) for n in SILVER_TABLES) > max(version("bronze", n) for n in BRONZE_SOURCES)


def _audit_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def run_concurrently(tasks: dict[str, Callable[[], dict]], max_workers: int = MAX_CONCURRENT_WRITES
                     ) -> dict[str, dict]:
    """Run independent table jobs as concurrent Spark jobs.

    Each task returns its audit row; a failing task yields a 'failed' row with
    the error. All tasks finish before the caller sees any failure, so every
    table is either fully replaced or left as it was.
    """
    def guarded(name: str, fn: Callable[[], dict]) -> dict:
        started = now()
        try:
            row = fn()
            row.setdefault("started_at", started)
            row.setdefault("ended_at", now())
            row.setdefault("status", "succeeded")
            return row
        except Exception as exc:
            return {"table_name": name, "status": "failed", "started_at": started,
                    "ended_at": now(), "error": f"{type(exc).__name__}: {exc}", "_exc": exc}

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {n: pool.submit(guarded, n, fn) for n, fn in tasks.items()}
        return {n: f.result() for n, f in futures.items()}


def _finish(store: TableStore, rows: dict[str, dict], run_id: str, step: str, layer: str) -> None:
    """Record audit rows for one job, then raise the first failure if any."""
    audit = []
    for name, row in rows.items():
        audit.append({**{k: v for k, v in row.items() if k != "_exc"}, "run_id": run_id,
                      "step": step, "layer": layer, "table_name": name})
    store.record(audit)
    for row in rows.values():
        if "_exc" in row:
            raise row["_exc"]


# --- bronze -----------------------------------------------------------------

def _is_quarantined():
    """The partition flag as a boolean (partition values read back as text)."""
    return F.col(QUARANTINED).cast("boolean")


class TooManyRejects(ValueError):
    """A load rejected more rows than its error budget allows."""


def load_source(spark: SparkSession, store: TableStore, source_dir: str, name: str,
                run_id: str, max_rejects: int | None = None) -> dict:
    """Load one export into its bronze table, quarantining over-long rows.

    The schema is checked before anything is written. Accepted and
    quarantined rows are written in one pass, split by the ``quarantined``
    partition column; rejected rows keep their reason. With ``max_rejects``
    set, a load rejecting more rows is refused before it is committed, so the
    previous table stays current. Returns the audit row.
    """
    raw = read_export(spark, source_path(spark, source_dir, name), name)
    marked = mark_rejects(raw, name).select(*SCHEMAS[name].fieldNames(), REJECT_REASON, QUARANTINED)

    def within_budget(written: DataFrame) -> None:
        if max_rejects is None:
            return
        bad = written.where(_is_quarantined()).count()  # reads only the quarantine partition
        if bad > max_rejects:
            raise TooManyRejects(f"{name}: {bad} rejected rows, more than {max_rejects} allowed")

    rows, extra = store.write(marked, "bronze", name, run_id, partition_by=[QUARANTINED],
                              counters={"rejected": F.sum(F.col(QUARANTINED).cast("long"))},
                              validate=within_budget)
    rejected = int(extra.get("rejected") or 0)
    return {"rows_read": rows, "rows_rejected": rejected, "rows_written": rows - rejected}


def load_sources(spark: SparkSession, store: TableStore, source_dir: str, names: list[str],
                 run_id: str, max_rejects: int | None = None) -> dict[str, dict]:
    """Load several exports concurrently; audit rows are recorded, then any
    failure is raised."""
    # Accepted and rejected rows go to two files at once; else Spark would sort
    # every row by the flag to set a few aside.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, "2")
    try:
        rows = run_concurrently({n: (lambda n=n: load_source(spark, store, source_dir, n, run_id, max_rejects))
                                 for n in names})
    finally:
        spark.conf.set(writers, before)
    _finish(store, rows, run_id, "bronze", "bronze")
    return rows


def bronze_table(store: TableStore, name: str) -> DataFrame:
    """Accepted rows of a bronze table, declared columns only."""
    return (store.read("bronze", name).where(~_is_quarantined())
            .select(*SCHEMAS[name].fieldNames()))


def quarantine(store: TableStore, name: str) -> DataFrame:
    """Rejected rows of a bronze table with their source and reason."""
    return (store.read("bronze", name).where(_is_quarantined())
            .select(F.lit(name).alias("source"), *SCHEMAS[name].fieldNames(), REJECT_REASON))


BRONZE_REPORT = ("table_name string, rows_read bigint, rows_rejected bigint, rows_loaded bigint, "
                 "status string, started_at timestamp, ended_at timestamp")


def bronze_refresh(spark: SparkSession, source_dir: str, store: TableStore,
                   run_id: str | None = None, max_rejects: int | None = None) -> DataFrame:
    """Replace the five bronze tables from the raw exports; one audit row each."""
    run_id = run_id or new_run_id()
    rows = load_sources(spark, store, source_dir, BRONZE_SOURCES, run_id, max_rejects)
    out = [(n, r["rows_read"], r["rows_rejected"], r["rows_written"], r["status"],
            r["started_at"], r["ended_at"]) for n, r in rows.items()]
    return _audit_frame(spark, out, BRONZE_REPORT)


# --- silver -----------------------------------------------------------------

def silver_frames(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The silver tables of the given exports as lazy plans over accepted bronze rows."""
    return {name: build(bronze[source]) for name, (source, build) in SILVER.items() if source in bronze}


SILVER_REPORT = "table_name string, rows_written bigint, status string, started_at timestamp, ended_at timestamp"


def silver_refresh(spark: SparkSession, store: TableStore, run_id: str | None = None,
                   sources: list[str] = BRONZE_SOURCES) -> DataFrame:
    """Rebuild the silver tables of ``sources`` from accepted bronze rows.

    Every row is stamped with ``dwh_create_date``, the refresh start time. Views
    published over this warehouse show the new rows from now on.
    """
    run_id = run_id or new_run_id()
    refresh_start = now()
    frames = silver_frames({n: bronze_table(store, n) for n in sources})
    stamp = wall_clock(refresh_start.replace(tzinfo=None))

    def build(name: str) -> dict:
        rows, _ = store.write(frames[name].withColumn("dwh_create_date", stamp), "silver", name, run_id)
        return {"rows_written": rows}

    rows = run_concurrently({n: (lambda n=n: build(n)) for n in frames})
    _finish(store, rows, run_id, "silver", "silver")
    if views.is_published(spark, store):
        views.point_tables(spark, store)
    out = [(n, r["rows_written"], r["status"], r["started_at"], r["ended_at"]) for n, r in rows.items()]
    return _audit_frame(spark, out, SILVER_REPORT)


def silver_table(store: TableStore, name: str) -> DataFrame:
    """Current rows of a silver table without the load stamp."""
    return store.read("silver", name).drop("dwh_create_date")


# --- calendar ---------------------------------------------------------------

CALENDAR_REPORT = "table_name string, rows_written bigint, status string"


def calendar_refresh(spark: SparkSession, source_dir: str, store: TableStore,
                     run_id: str | None = None) -> DataFrame:
    """Load the events calendar, refuse overlapping events, then build dim_date.

    Nothing is written when events overlap. The events table is written
    before the date dimension, which is built from the written events.
    """
    run_id = run_id or new_run_id()
    raw = read_export(spark, source_path(spark, source_dir, "event_calendar"), "event_calendar") \
        .where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    parsed = cal.parse_events(raw)
    events = parsed.where(F.col("reject_reason").isNull()).select(*cal.EVENT_COLUMNS)
    cal.require_no_overlaps(events)
    started = now()
    store.write(cal.rejected_events(raw), "quarantine", "special_events_calendar", run_id)
    n_events, _ = store.write(events, "silver", "special_events_calendar", run_id)
    stored = store.read("silver", "special_events_calendar")
    dates = cal.dim_date(spark, stored)

    def unique_keys(written: DataFrame) -> None:
        if quality.check_unique(written, "date_key").limit(1).count():
            raise cal.OverlappingEvents("dim_date has repeated date keys")

    n_days, _ = store.write(dates, "silver", "dim_date", run_id, validate=unique_keys)
    store.record([
        {"run_id": run_id, "step": "calendar", "layer": "silver",
         "table_name": "special_events_calendar", "rows_written": n_events, "status": "succeeded",
         "started_at": started, "ended_at": now()},
        {"run_id": run_id, "step": "calendar", "layer": "silver", "table_name": "dim_date",
         "rows_written": n_days, "status": "succeeded", "started_at": started, "ended_at": now()}])
    return _audit_frame(spark, [("special_events_calendar", n_events, "succeeded"),
                                ("dim_date", n_days, "succeeded")], CALENDAR_REPORT)


# --- gold -------------------------------------------------------------------

def gold_publish(spark: SparkSession, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Create or replace the four reporting views; one row per view with its
    row count. They outlive the session and follow later refreshes."""
    run_id = run_id or new_run_id()
    rows = run_concurrently({v: (lambda v=v: {"rows_written": spark.table(v).count()}) for v in views.publish(spark, store)})
    _finish(store, rows, run_id, "gold", "gold")
    return _audit_frame(spark, [(v, r["rows_written"]) for v, r in rows.items()],
                        "view_name string, row_count bigint")


def reload(spark: SparkSession, source_dir: str, store: TableStore, run_id: str | None = None,
           sources: list[str] = BRONZE_SOURCES) -> None:
    """Replace bronze and silver from new exports. Published views show the new
    rows without being published again; the quarantine holds this load's rejects."""
    run_id = run_id or new_run_id()
    load_sources(spark, store, source_dir, sources, run_id)
    silver_refresh(spark, store, run_id, sources)


# --- checks -----------------------------------------------------------------

CHECK_REPORT = "check_id int, check_name string, violations bigint, passed boolean"


def quality_check_run(spark: SparkSession, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Run the eleven checks over current silver, store each check's rows for
    review and report the counts."""
    run_id = run_id or new_run_id()
    silver = {n: silver_table(store, n) for n in SILVER_TABLES}

    def run(check: quality.Check) -> dict:
        rows, _ = store.write(check.query(silver[check.table]), "quality", check.name, run_id)
        return {"rows_written": rows}

    rows = run_concurrently({c.name: (lambda c=c: run(c)) for c in quality.CHECKS})
    _finish(store, rows, run_id, "checks", "quality")
    out = [(c.check_id, c.name, rows[c.name]["rows_written"],
            None if c.review else rows[c.name]["rows_written"] == 0) for c in quality.CHECKS]
    return _audit_frame(spark, out, CHECK_REPORT)


# --- everything -------------------------------------------------------------

WAREHOUSE_REPORT = "layer string, object_name string, row_count bigint"
STEPS = ["bronze", "silver", "calendar", "gold", "checks"]
STEP_OUTPUTS = {
    "bronze": [("bronze", n) for n in BRONZE_SOURCES],
    "silver": [("silver", n) for n in SILVER_TABLES],
    "calendar": [("silver", "special_events_calendar"), ("silver", "dim_date")],
    "gold": [],
    "checks": [("quality", c.name) for c in quality.CHECKS],
}


def _outputs_present(store: TableStore, step: str) -> bool:
    """A step recorded as finished counts only if its tables are readable."""
    return all(store.current(layer, name) is not None for layer, name in STEP_OUTPUTS.get(step, []))


def warehouse_refresh(spark: SparkSession, source_dir: str, store: TableStore,
                      run_id: str) -> DataFrame:
    """Refresh bronze, silver, calendar and gold, then run the checks.

    Each finished step is recorded under ``run_id``; running again with the
    same id skips finished steps and completes the rest, so a stop at any
    point is resumed without redoing or half-writing anything.
    """
    done = {step for step in store.completed_steps(run_id) if _outputs_present(store, step)}

    def mark(step: str) -> None:
        store.record([{"run_id": run_id, "step": step, "layer": "step", "table_name": step,
                       "status": "succeeded", "started_at": now(), "ended_at": now()}])

    for step in STEPS:
        if step in done:
            continue
        if step == "bronze":
            bronze_refresh(spark, source_dir, store, run_id)
        elif step == "silver":
            silver_refresh(spark, store, run_id)
        elif step == "calendar":
            calendar_refresh(spark, source_dir, store, run_id)
        elif step == "gold":
            gold_publish(spark, store, run_id)
        else:
            quality_check_run(spark, store, run_id)
        mark(step)
    if "gold" in done and not views.is_published(spark, store):  # a catalog without a metastore was restarted
        views.publish(spark, store)
    audit = store.audit().where((F.col("run_id") == run_id) & (F.col("status") == "succeeded")
                                & F.col("layer").isin("bronze", "silver", "gold"))
    latest = audit.groupBy("layer", "table_name").agg(
        F.max_by("rows_written", F.struct("ended_at", "started_at")).alias("row_count"))
    return latest.select("layer", F.col("table_name").alias("object_name"),
                         F.col("row_count").cast(T.LongType()).alias("row_count"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

def _within_limits_sql(name: str) -> str:
    limits = TEXT_LIMITS.get(name, {})
    tests = [f"coalesce(length({c}), 0) <= {n}" for c, n in limits.items()]
    return " AND ".join(tests) if tests else "TRUE"


def accepted_rows_sql(name: str) -> str:
    """Rows of a raw export within its declared text lengths."""
    return f"SELECT * FROM main.{name} WHERE {_within_limits_sql(name)}"


LOAD_BANK_FEED_SQL = accepted_rows_sql("bank_feed")
LOAD_ORDER_DETAILS_SQL = accepted_rows_sql("order_details")
LOAD_EMAIL_CAMPAIGNS_SQL = accepted_rows_sql("email_campaigns")
LOAD_FACEBOOK_DAILY_SQL = accepted_rows_sql("facebook_daily")
LOAD_INSTAGRAM_DAILY_SQL = accepted_rows_sql("instagram_daily")

# The raw table names rebound to their accepted rows, so any query over the
# exports can be evaluated over what bronze keeps.
ACCEPTED_EXPORTS_CTE = "WITH " + ", ".join(
    f"{n} AS ({accepted_rows_sql(n)})" for n in BRONZE_SOURCES) + "\n"

QUALITY_CHECK_RUN_SQL = ACCEPTED_EXPORTS_CTE + f"SELECT * FROM ({quality.QUALITY_CHECK_RUN_SQL})"

GOLD_PUBLISH_SQL = ACCEPTED_EXPORTS_CTE + f"""
SELECT * FROM (VALUES
  ('vw_revenue_daily', (SELECT count(*) FROM ({revenue.REVENUE_DAILY_SQL}))),
  ('fact_sm_data', (SELECT count(*) FROM ({mkt.SOCIAL_DAILY_SQL}))),
  ('vw_prod_summary', (SELECT count(*) FROM ({products.PRODUCT_SUMMARY_SQL}))),
  ('vw_cust_summary', (SELECT count(*) FROM ({cust.CUSTOMER_SUMMARY_SQL})))
) t(view_name, row_count)
"""

WAREHOUSE_REFRESH_SQL = ACCEPTED_EXPORTS_CTE + f"""
SELECT * FROM (VALUES
  ('bronze', 'order_details', (SELECT count(*) FROM order_details)),
  ('bronze', 'bank_feed', (SELECT count(*) FROM bank_feed)),
  ('bronze', 'email_campaigns', (SELECT count(*) FROM email_campaigns)),
  ('bronze', 'facebook_daily', (SELECT count(*) FROM facebook_daily)),
  ('bronze', 'instagram_daily', (SELECT count(*) FROM instagram_daily)),
  ('silver', 'order_lines', (SELECT count(*) FROM order_details)),
  ('silver', 'dim_customers', (SELECT count(*) FROM ({cust.DIM_CUSTOMERS_SQL}))),
  ('silver', 'dim_products', (SELECT count(*) FROM ({cust.DIM_PRODUCTS_SQL}))),
  ('silver', 'revenue_ledger', (SELECT count(*) FROM ({revenue.REVENUE_LEDGER_SQL}))),
  ('silver', 'facebook_clean', (SELECT count(*) FROM facebook_daily)),
  ('silver', 'instagram_clean', (SELECT count(*) FROM instagram_daily)),
  ('silver', 'campaign_clean', (SELECT count(*) FROM email_campaigns)),
  ('silver', 'special_events_calendar', (SELECT count(*) FROM ({cal.LOAD_EVENT_CALENDAR_SQL}))),
  ('silver', 'dim_date', (SELECT count(*) FROM ({cal.DIM_DATE_SQL}))),
  ('gold', 'vw_revenue_daily', (SELECT count(*) FROM ({revenue.REVENUE_DAILY_SQL}))),
  ('gold', 'fact_sm_data', (SELECT count(*) FROM ({mkt.SOCIAL_DAILY_SQL}))),
  ('gold', 'vw_prod_summary', (SELECT count(*) FROM ({products.PRODUCT_SUMMARY_SQL}))),
  ('gold', 'vw_cust_summary', (SELECT count(*) FROM ({cust.CUSTOMER_SUMMARY_SQL})))
) t(layer, object_name, row_count)
"""
