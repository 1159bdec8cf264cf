"""Reading exports, the versioned table store, refresh jobs and streams."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellarhouse.operators import customers as cust
from cellarhouse.operators import revenue
from cellarhouse.plans import jobs, refresh
from cellarhouse.sources.exports import SchemaMismatch, accepted, read_export, rejected
from cellarhouse.sources.schemas import SCHEMAS
from cellarhouse.sources.store import TableStore
from cellarhouse.streaming import streams
from tests.helpers import data_dir


def test_csv_export_binds_by_position_and_quarantines(spark, scratch):
    path = os.path.join(scratch, "bank_feed.csv")
    # Made-up bank lines: a quoted comma, a CRLF line, text in the amount field,
    # and a name longer than the 150 characters the warehouse accepts.
    with open(path, "w", newline="") as f:
        f.write("date,kind,name,memo,amount,exported\n")
        f.write('2024-01-02,CREDIT,"SHOP, INC",m,12.50,2024-01-03 06:00:00\r\n')
        f.write("2024-01-02,DEBIT,RENT,m,abc,2024-01-03 06:00:00\n")
        f.write("2024-01-02,CREDIT," + "X" * 151 + ",m,1.00,2024-01-03 06:00:00\n")
    df = read_export(spark, path, "bank_feed")
    ok = accepted(df, "bank_feed").collect()
    assert [(r.bank_transaction_name, str(r.bank_amount)) for r in ok] == [("SHOP, INC", "12.50")]
    reasons = sorted(r.reject_reason for r in rejected(df, "bank_feed").collect())
    assert reasons == ["bank_transaction_name longer than 150 characters", "unparseable row"]


def test_parquet_export_with_wrong_schema_is_refused(spark, scratch):
    path = os.path.join(scratch, "facebook_daily.parquet")
    spark.createDataFrame([(1, 2)], "facebook_date int, facebook_follows int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_export(spark, path, "facebook_daily")


def test_store_keeps_old_version_when_validation_fails(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(3), "silver", "t", "r1")
    assert store.read("silver", "t").count() == 3

    def refuse(_df):
        raise ValueError("bad table")

    with pytest.raises(ValueError):
        store.write(spark.range(5), "silver", "t", "r2", validate=refuse)
    assert store.read("silver", "t").count() == 3
    store.write(spark.range(7), "silver", "t", "r3")
    assert store.read("silver", "t").count() == 7


def test_bronze_load_failure_is_audited_and_keeps_table(spark, scratch):
    src = os.path.join(scratch, "exports")
    os.makedirs(src)
    good = data_dir("sf0.001")
    spark.read.parquet(os.path.join(good, "facebook_daily.parquet")).write.parquet(
        os.path.join(src, "facebook_daily.parquet"))
    store = TableStore(spark, os.path.join(scratch, "wh"))
    refresh.load_sources(spark, store, src, ["facebook_daily"], "r1")
    before = store.read("bronze", "facebook_daily").count()
    bad = os.path.join(scratch, "exports2")
    os.makedirs(bad)
    spark.createDataFrame([(1,)], "facebook_date int").write.parquet(os.path.join(bad, "facebook_daily.parquet"))
    with pytest.raises(SchemaMismatch):
        refresh.load_sources(spark, store, bad, ["facebook_daily"], "r2")
    assert store.read("bronze", "facebook_daily").count() == before
    statuses = {r.run_id: r.status for r in store.audit().collect()}
    assert statuses == {"r1": "succeeded", "r2": "failed"}


def test_warehouse_refresh_resumes_and_repeats_identically(spark, scratch):
    folder = data_dir("sf0.001")
    store = TableStore(spark, scratch)
    refresh.bronze_refresh(spark, folder, store, "run-a")
    store.record([{"run_id": "run-a", "step": "bronze", "layer": "step", "table_name": "bronze",
                   "status": "succeeded"}])
    # a stop after bronze: the second call completes the remaining steps
    first = sorted(tuple(r) for r in refresh.warehouse_refresh(spark, folder, store, "run-a").collect())
    again = sorted(tuple(r) for r in refresh.warehouse_refresh(spark, folder, store, "run-a").collect())
    assert first == again
    layers = {r[0] for r in first}
    assert layers == {"bronze", "silver", "gold"}
    assert len(first) == 5 + 9 + 4
    silver = refresh.silver_table(store, "dim_customers")
    expected = cust.dim_customers(refresh.bronze_table(store, "order_details"))
    assert silver.exceptAll(expected).count() == 0 and expected.exceptAll(silver).count() == 0


def test_streams_restart_without_loss_or_repeats(spark, scratch):
    folder = data_dir("sf0.001")
    raw = jobs.Exports(spark, folder)
    root = os.path.join(scratch, "ledger")
    first = streams.revenue_ledger_stream(spark, folder, root)
    second = streams.revenue_ledger_stream(spark, folder, root)  # restart: nothing new
    expected = revenue.revenue_ledger(raw.bank_feed)
    for got in (first, second):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    root = os.path.join(scratch, "dedup")
    once = streams.dedup_order_lines_stream(spark, folder, root)
    twice = streams.dedup_order_lines_stream(spark, folder, root)
    distinct = raw.order_details.distinct()
    for got in (once, twice):
        assert got.count() == distinct.count()
        assert got.exceptAll(distinct).count() == 0


def test_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "rows")
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "x", None)], "k int, v string, w string") \
        .withColumn("exported_at", F.lit("2024-01-02 06:00:00").cast("timestamp_ntz")) \
        .withColumn(streams.EXPORT_PERIOD, streams.export_period())
    streams.append_distinct(rows, table)
    streams.append_distinct(rows, table)
    assert spark.read.parquet(table).count() == 2


def test_running_daily_totals_equal_batch_totals(spark, scratch):
    folder = data_dir("sf0.001")
    got = streams.revenue_daily_stream(spark, folder, os.path.join(scratch, "daily"))
    want = revenue.revenue_daily(jobs.Exports(spark, folder).ledger())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upserts_equal_their_batch_definitions(spark, scratch):
    folder = data_dir("sf0.001")
    raw = jobs.Exports(spark, folder).order_details
    dim = streams.customer_dimension_upsert(spark, folder, os.path.join(scratch, "dim"))
    want = cust.dim_customers(raw)
    assert dim.exceptAll(want).count() == 0 and want.exceptAll(dim).count() == 0
    current = streams.order_lines_upsert(spark, folder, os.path.join(scratch, "orders"))
    latest = raw.where(F.col("order_num").isNotNull()).groupBy("order_num").agg(
        F.max("exported_at").alias("exported_at"))
    want = raw.join(latest, ["order_num", "exported_at"], "left_semi").select(*raw.columns).distinct()
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0


def test_gold_views_read_the_clock_when_queried(spark, scratch):
    folder = data_dir("sf0.001")
    store = TableStore(spark, scratch)
    refresh.bronze_refresh(spark, folder, store)
    refresh.silver_refresh(spark, store)
    report = {r.view_name: r.row_count for r in refresh.gold_publish(spark, store).collect()}
    assert set(report) == {"vw_revenue_daily", "fact_sm_data", "vw_prod_summary", "vw_cust_summary"}
    assert report["vw_cust_summary"] == spark.table("vw_cust_summary").count()
    plan = spark.table("vw_cust_summary")._jdf.queryExecution().analyzed().toString().lower()
    assert "localtimestamp" in plan


def test_scale_settings_cover_the_input():
    from cellarhouse.session import scale_settings

    s = scale_settings(100 * 1024 ** 4, 8000)
    assert int(s["spark.sql.shuffle.partitions"]) == 100 * 4 * 1024  # 256 MB each
    assert int(scale_settings(10, 8)["spark.sql.shuffle.partitions"]) == 24


def test_upsert_snapshots_give_the_same_tables(spark, scratch):
    folder = data_dir("sf0.001")
    raw = jobs.Exports(spark, folder).order_details
    root = os.path.join(scratch, "dim")
    # compact_every=0 takes a snapshot after every run; a second run then
    # reads the snapshot plus no newer batches
    first = streams.customer_dimension_upsert(spark, folder, root, compact_every=0)
    assert streams.latest_snapshot(spark, root)[1] is not None
    second = streams.customer_dimension_upsert(spark, folder, root, compact_every=0)
    want = cust.dim_customers(raw)
    for got in (first, second):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    root = os.path.join(scratch, "orders")
    a = streams.order_lines_upsert(spark, folder, root, compact_every=0)
    b = streams.order_lines_upsert(spark, folder, root, compact_every=0)
    assert streams.latest_snapshot(spark, root)[1] is not None
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_totals_snapshot_and_restart(spark, scratch):
    folder = data_dir("sf0.001")
    root = os.path.join(scratch, "daily")
    first = streams.revenue_daily_stream(spark, folder, root, compact_every=0)
    assert streams.latest_snapshot(spark, root)[1] is not None
    second = streams.revenue_daily_stream(spark, folder, root, compact_every=0)
    want = revenue.revenue_daily(jobs.Exports(spark, folder).ledger())
    for got in (first, second):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_command_line_runs_a_query(spark, scratch, capsys):
    from cellarhouse.__main__ import main, query_names

    assert {"customer_summary", "warehouse_refresh", "stream_revenue_ledger"} <= set(query_names())
    out = os.path.join(scratch, "daily")
    assert main(["query", "revenue_daily", "--exports", data_dir("sf0.001"), "--out", out]) == 0
    want = revenue.revenue_daily(jobs.Exports(spark, data_dir("sf0.001")).ledger())
    got = spark.read.parquet(out)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_half_written_version_is_ignored_and_rerun_matches(spark, scratch):
    folder = data_dir("sf0.001")
    store = TableStore(spark, scratch)
    refresh.bronze_refresh(spark, folder, store, "clean")
    clean = refresh.bronze_table(store, "bank_feed")
    # a later load stopped after writing some data files but before its commit
    stopped = os.path.join(scratch, "bronze", "bank_feed", "v-99991231T000000000000-stopped")
    spark.range(3).write.parquet(stopped)
    assert store.current("bronze", "bank_feed") != stopped
    assert refresh.bronze_table(store, "bank_feed").exceptAll(clean).count() == 0
    refresh.bronze_refresh(spark, folder, store, "rerun")
    again = refresh.bronze_table(store, "bank_feed")
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_error_budget_refuses_a_load_and_keeps_the_table(spark, scratch):
    folder = data_dir("sf0.01")
    store = TableStore(spark, scratch)
    refresh.load_sources(spark, store, folder, ["bank_feed"], "first")
    before = store.current("bronze", "bank_feed")
    with pytest.raises(refresh.TooManyRejects):
        refresh.load_sources(spark, store, folder, ["bank_feed"], "strict", max_rejects=0)
    assert store.current("bronze", "bank_feed") == before
    failed = store.audit().where("run_id = 'strict'").first()
    assert failed.status == "failed" and "TooManyRejects" in failed.error


def test_csv_campaigns_parse_timestamps_with_and_without_fractions(spark, scratch):
    path = os.path.join(scratch, "email_campaigns.csv")
    # Made-up campaign rows with whole-second, millisecond and missing send times.
    counts = ",".join(["1"] * 8) + ",0.5,1,1,0.1,1,0,0,0"
    with open(path, "w") as f:
        f.write("id,title,subject,audience,sent,weekday," + ",".join(f"c{i}" for i in range(16)) + "\n")
        f.write(f"a1,T,S,News,2024-01-01 23:59:59.700,Monday,{counts}\n")
        f.write(f"a2,T,S,News,2024-01-02 08:00:00,Tue,{counts}\n")
        f.write(f"a3,T,S,,,,{counts}\n")
    df = read_export(spark, path, "email_campaigns")
    rows = {r.unique_id: r for r in df.collect()}
    assert all(r.reject_reason is None for r in rows.values())
    assert str(rows["a1"].send_date) == "2024-01-01 23:59:59.700000"
    assert str(rows["a2"].send_date) == "2024-01-02 08:00:00"
    assert rows["a3"].send_date is None and rows["a3"].email_audience is None


def test_history_lists_committed_versions_newest_first(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(2), "silver", "t", "r1")
    store.write(spark.range(4), "silver", "t", "r2")
    spark.range(9).write.parquet(os.path.join(scratch, "silver", "t", "v-99991231T000000000000-open"))
    versions = store.history("silver", "t")
    assert [store.read_version(v).count() for v in versions] == [4, 2]
    with pytest.raises(FileNotFoundError):
        store.read_version(os.path.join(scratch, "silver", "t", "v-99991231T000000000000-open"))


def test_command_line_refresh_runs_and_repeats(spark, capsys):
    from cellarhouse.__main__ import main

    folder = data_dir("sf0.001")
    assert main(["refresh", "--exports", folder, "--run-id", "cli-test"]) == 0
    first = capsys.readouterr().out
    assert main(["refresh", "--exports", folder, "--run-id", "cli-test"]) == 0
    second = capsys.readouterr().out
    assert "vw_cust_summary" in first and "dim_date" in first
    assert sorted(first.splitlines()) == sorted(second.splitlines())


def order_rows(spark, rows):
    """Order lines made up for a test, from (order_num, exported_at, quantity)."""
    given = spark.createDataFrame(rows, "order_num bigint, exported_at string, quantity int")
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS["order_details"].fields])


def test_merged_batches_are_logged_as_they_come(spark, scratch):
    early, late = "2024-01-02 06:00:00", "2024-02-02 06:00:00"
    rows = order_rows(spark, [(1, early, 1), (1, early, 1), (1, early, 2), (2, early, 5), (1, late, 3), (1, late, 3), (None, early, 7)])
    rows.coalesce(1).write.parquet(os.path.join(scratch, "in", "order_details.parquet"))
    root = os.path.join(scratch, "orders")
    current = streams.order_lines_upsert(spark, os.path.join(scratch, "in"), root)
    assert sorted((r.order_num, r.quantity) for r in current.collect()) == [(1, 3), (2, 5)]
    # Repeats are dropped on reading, so no batch is shuffled to be logged.
    log = spark.read.parquet(os.path.join(root, "merged"))
    assert log.count() == 6
    log.where(f"{streams.BATCH} = 0").drop(streams.BATCH).write.parquet(os.path.join(root, "merged", f"{streams.BATCH}=1"))
    assert sorted((r.order_num, r.quantity) for r in streams.resolve_orders(spark, root).collect()) == [(1, 3), (2, 5)]


def test_distinct_rows_are_found_in_one_shuffle(spark):
    early, late = "2024-01-02 06:00:00", "2024-02-02 06:00:00"
    batch = order_rows(spark, [(1, early, 1), (1, early, 1), (None, early, 1), (None, early, 1), (1, late, 1), (2, late, None)])
    stored = order_rows(spark, [(None, early, 1), (2, late, None), (3, late, 1)])
    new = streams.rows_to_add(batch, stored, "order_num")
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.order_num, str(r.exported_at)) for r in new.collect()) == [(1, early), (1, late)]
    assert streams.rows_to_add(order_rows(spark, []), None).count() == 0
