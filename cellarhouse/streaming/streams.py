"""Streaming jobs over the exports.

* :func:`csv_intake` takes in CSV files as they arrive and sets broken lines aside.
* :func:`revenue_ledger_stream` classifies bank lines as they arrive and appends
  revenue rows with the exactly-once Parquet file sink.
* :func:`dedup_order_lines_stream` appends each distinct order row once. Exact
  repeats always share ``exported_at``, so a micro-batch is checked only
  against the stored rows of the same export period: the sink table is
  partitioned by that period and only its partitions are read. No state store holds
  every row ever seen, and a replayed micro-batch adds nothing.
* :func:`revenue_daily_stream` keeps running totals per (day, revenue type) in
  the state store with no watermark, so late rows revise their own day
  however late; each micro-batch's changed totals are written as a change set
  keyed by batch id (replays overwrite the same set).
* :func:`order_lines_upsert` and :func:`customer_dimension_upsert` merge export
  batches idempotently into append-only logs with periodic snapshots; the
  current table is the newest snapshot merged with the batches after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarhouse.operators import customers as cust
from cellarhouse.operators.revenue import REPORT_END, REPORT_START, revenue_daily, revenue_ledger
from cellarhouse.session import file_signature, is_folder, join_path, source_path, state_tag, unsorted_writes, workspace
from cellarhouse.sources.exports import CSV_OPTIONS, QUARANTINED, REJECT_REASON, csv_schema, mark_rejects, parse_csv
from cellarhouse.sources.schemas import SCHEMAS

# Partition column of merged order tables: the month of ``exported_at``.
# Exact repeats share ``exported_at``, so a batch is checked only against the
# stored rows of its own export months, filtered to its own ``exported_at``
# values. Each append writes new files covering few export times, so Parquet
# min/max statistics skip the files of every other export: a nightly batch
# reads almost nothing whatever the size of the table.
EXPORT_PERIOD = "export_period"
EXPORT_GRAIN = "month"
# Files read per micro-batch, so a large backlog is ingested in bounded steps.
MAX_FILES_PER_TRIGGER = 1000
# Rows that one task compares and writes when distinct rows are appended.
ROWS_PER_RANGE = 250_000


def export_period(grain: str = EXPORT_GRAIN):
    """The partition value of a row: the month (or day) of ``exported_at``."""
    return F.trunc(F.to_date("exported_at"), grain) if grain != "day" else F.to_date("exported_at")


def stream_root(spark: SparkSession, job: str, source_dir: str, name: str) -> str:
    """Folder for one job's checkpoint and sink, stable per source folder so a
    rerun resumes the same stream.

    New files in a folder export continue the stream. An export that is a single
    file can only change by being replaced, which starts the job's tables anew.
    """
    path = source_path(spark, source_dir, name)
    replaced = "" if is_folder(spark, path) else file_signature(spark, path)
    return join_path(workspace(spark), "streams", f"{job}-{state_tag(source_dir, replaced)}")


def read_export_stream(spark: SparkSession, source_dir: str, name: str,
                       max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The export ``name`` as a file stream with its declared schema.

    A folder export streams every file in it; a single-file export streams
    its folder filtered to that file. CSV lines that don't fit are left out.
    """
    path = source_path(spark, source_dir, name)
    csv = path.lower().endswith(".csv")
    reader = spark.readStream.schema(csv_schema(name) if csv else SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_folder(spark, path):
        path, _, file = path.rpartition("/")
        reader = reader.option("pathGlobFilter", file)
    if csv:
        return parse_csv(reader.options(**CSV_OPTIONS).csv(path), name).where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON, "line")
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- CSV intake ---------------------------------------------------------------

SOURCE_FILE = "source_file"


def csv_intake(spark: SparkSession, folder: str, name: str, root: str,
               max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Take in the CSV files of an export that arrived in ``folder`` (or below it)
    since the last call, and return all accepted rows so far.

    Rows go to one table, split by ``quarantined``: lines with a value that doesn't
    fit its column and rows with over-long text are set aside whole, with file and
    reason (see :func:`csv_rejects`). Progress and rows are committed together, so a
    stop neither loses nor repeats a row, and the order of the files doesn't matter.
    """
    reader = (spark.readStream.schema(csv_schema(name)).options(**CSV_OPTIONS)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.csv(folder).select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))
    with unsorted_writes(spark, 4):  # a file is read by one task, which would sort all of it
        _run(mark_rejects(parse_csv(lines, name), name).writeStream.format("parquet").partitionBy(QUARANTINED)
             .option("checkpointLocation", join_path(root, "checkpoint")).outputMode("append")
             .trigger(availableNow=True).start(join_path(root, "table")))
    return _taken_in(spark, name, root, False).select(*SCHEMAS[name].fieldNames())


def _taken_in(spark: SparkSession, name: str, root: str, quarantined: bool) -> DataFrame:
    """The intake table's accepted or quarantined rows; none before the first file."""
    columns = [*SCHEMAS[name].fields, *[T.StructField(c, T.StringType()) for c in (SOURCE_FILE, REJECT_REASON, "line")]]
    schema = T.StructType([*columns, T.StructField(QUARANTINED, T.BooleanType())])
    return spark.read.schema(schema).parquet(join_path(root, "table")).where(F.col(QUARANTINED) == quarantined)


def csv_rejects(spark: SparkSession, name: str, root: str) -> DataFrame:
    """What :func:`csv_intake` set aside: ``source_file``, ``reject_reason`` and the broken
    line, or the parsed columns where only a text was too long."""
    return _taken_in(spark, name, root, True).select(SOURCE_FILE, REJECT_REASON, "line", *SCHEMAS[name].fieldNames())


# --- ledger -----------------------------------------------------------------

def revenue_ledger_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Classify the bank feed as a stream and append revenue rows to the ledger.

    Runs all available input (``availableNow``) and returns the ledger table.
    """
    root = root or stream_root(spark, "revenue_ledger", source_dir, "bank_feed")
    out, ckpt = join_path(root, "table"), join_path(root, "checkpoint")
    bank = read_export_stream(spark, source_dir, "bank_feed")
    query = (revenue_ledger(bank).writeStream.format("parquet")
             .option("checkpointLocation", ckpt).outputMode("append")
             .trigger(availableNow=True).start(out))
    _run(query)
    return spark.read.parquet(out)


# --- distinct order rows ------------------------------------------------------

def _partition_paths(spark: SparkSession, table: str, periods: list) -> list[str]:
    """Existing partition folders of ``table`` for ``periods`` (one listing)."""
    if not _has_data(spark, table):
        return []
    fs, folder = _fs(spark, table)
    present = {st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory()}
    wanted = {f"{EXPORT_PERIOD}={p}" for p in periods}
    return [join_path(table, name) for name in sorted(present & wanted)]


def rows_to_add(batch: DataFrame, stored: DataFrame | None, together: str | None = None) -> DataFrame:
    """The distinct rows of ``batch`` that ``stored`` doesn't hold (all columns, nulls equal).

    Rows are shuffled once, by ranges of export time: equal rows meet, each export period
    gets few files, and rows with the same value of ``together`` lie side by side, where
    they compress well. The hash lets a large export span several ranges. The number of
    ranges follows the number of rows, so a task's memory doesn't grow with the batch.
    """
    cols = batch.columns
    rows = batch.withColumn("_stored", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(stored.select(*cols, F.lit(True).alias("_stored")))
    order = ["exported_at", *([together] if together else []), "_hash"]
    ranges = rows.withColumn("_hash", F.xxhash64(*cols)).repartitionByRange(rows.count() // ROWS_PER_RANGE + 1, *order)
    return (ranges.groupBy(*cols, "_hash").agg(F.max("_stored").alias("_stored"))
            .where(~F.col("_stored")).select(*cols))


def append_distinct(batch: DataFrame, table: str, together: str | None = None) -> None:
    """Append the rows of ``batch`` not already in ``table`` (see :func:`rows_to_add`).
    Idempotent: applying the same rows again adds nothing.
    ``batch`` carries ``exported_at`` and its ``export_period``.

    Only the table's partitions for the export periods in the batch are read,
    filtered to the range of its export times.
    """
    spark = batch.sparkSession
    stored = None
    if _has_data(spark, table):
        span = batch.agg(F.collect_set(EXPORT_PERIOD).alias("periods"), F.min("exported_at").cast("string").alias("first"),
                         F.max("exported_at").cast("string").alias("last")).first()
        existing = _partition_paths(spark, table, sorted(span.periods))
        if existing:
            stored = (spark.read.option("basePath", table).parquet(*existing)
                      .where(F.col("exported_at").between(*[F.lit(t).cast("timestamp_ntz") for t in (span.first, span.last)])))
    rows_to_add(batch, stored, together).write.mode("append").partitionBy(EXPORT_PERIOD).parquet(table)


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def dedup_order_lines_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Ingest order rows, dropping rows equal to an earlier row in all twenty
    columns. Late rows are never dropped."""
    root = root or stream_root(spark, "order_lines_dedup", source_dir, "order_details")
    table, ckpt = join_path(root, "table"), join_path(root, "checkpoint")
    rows = read_export_stream(spark, source_dir, "order_details", max_files_per_trigger) \
        .withColumn(EXPORT_PERIOD, export_period())
    query = (rows.writeStream.option("checkpointLocation", ckpt)
             .foreachBatch(lambda df, _: append_distinct(df, table, "order_num"))
             .trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(table).select(*SCHEMAS["order_details"].fieldNames())


# --- running daily totals -------------------------------------------------------

def revenue_daily_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                         compact_every: int = 16) -> DataFrame:
    """Daily revenue by type over the reporting window, kept as running totals.

    The state store holds one running total per (day, revenue type); each
    micro-batch writes the totals it changed as a change set keyed by batch
    id (a replay overwrites the same set). The current table is the newest
    total per key across the newest snapshot and later change sets.
    """
    root = root or stream_root(spark, "revenue_daily", source_dir, "bank_feed")
    changes, ckpt = join_path(root, "changes"), join_path(root, "checkpoint")
    bank = read_export_stream(spark, source_dir, "bank_feed")
    totals = revenue_daily(revenue_ledger(bank), REPORT_START, REPORT_END)

    def write_changes(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(join_path(changes, f"{BATCH}={batch_id}"))
        _mark_batch(spark, root, batch_id)

    query = (totals.writeStream.outputMode("update").option("checkpointLocation", ckpt)
             .foreachBatch(write_changes).trigger(availableNow=True).start())
    _run(query)
    _maybe_compact(spark, root, resolve_totals, compact_every)
    return resolve_totals(spark, root).drop(BATCH)


def resolve_totals(spark: SparkSession, root: str) -> DataFrame:
    """Newest running total per (day, type): snapshot plus later change sets."""
    covered, snap = latest_snapshot(spark, root)
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(snap))
    newer = _log_since(spark, join_path(root, "changes"), covered)
    if newer is not None:
        parts.append(newer.select("transaction_date", "revenue_type", "total_revenue", BATCH))
    if not parts:
        return spark.createDataFrame([], "transaction_date date, revenue_type string, "
                                         f"total_revenue decimal(22,2), {BATCH} int")
    sets = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (sets.groupBy("transaction_date", "revenue_type")
            .agg(F.max_by(F.struct("total_revenue", BATCH), F.col(BATCH)).alias("t"))
            .select("transaction_date", "revenue_type", "t.total_revenue", F.col(f"t.{BATCH}").alias(BATCH)))


# --- upserts ---------------------------------------------------------------------
# Each upsert keeps an append-only log of what every micro-batch merged
# (tagged with its batch id) plus committed snapshots. A snapshot holds the
# merged result of all batches up to some id; readers combine the newest
# snapshot with only the batches after it. Both merges are associative
# (newest export per order; min/max per customer), so this equals merging
# everything, and a read never rescans the whole log once a snapshot exists.

BATCH = "merge_batch"
COMPACT_EVERY = 16
SNAPSHOT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_snapshot(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """(batch id covered, folder) of the newest committed snapshot, or (-1, None)."""
    fs, snaps = _fs(spark, join_path(root, "snapshots"))
    if not fs.exists(snaps):
        return -1, None
    best = (-1, None)
    for status in fs.listStatus(snaps):
        name = status.getPath().getName()
        if not name.startswith("upto="):
            continue
        upto = int(name[5:].split("-")[0])
        path = join_path(root, "snapshots", name)
        marker_fs, marker = _fs(spark, join_path(path, SNAPSHOT_MARKER))
        if upto > best[0] and marker_fs.exists(marker):
            best = (upto, path)
    return best


def _log_since(spark: SparkSession, log: str, after: int) -> DataFrame | None:
    if not _has_data(spark, log):
        return None
    return spark.read.parquet(log).where(F.col(BATCH) > after)


def _mark_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record that a micro-batch has been fully merged."""
    fs, marker = _fs(spark, join_path(root, "batches", str(batch_id)))
    fs.create(marker, True).close()


def _max_batch(spark: SparkSession, root: str) -> int:
    """Newest fully merged micro-batch, from the batch markers."""
    fs, folder = _fs(spark, join_path(root, "batches"))
    if not fs.exists(folder):
        return -1
    ids = [int(st.getPath().getName()) for st in fs.listStatus(folder) if st.getPath().getName().isdigit()]
    return max(ids, default=-1)


def _snapshot(spark: SparkSession, root: str, current: DataFrame, upto: int) -> None:
    """Write a new snapshot folder (never an existing one) and commit it."""
    path = join_path(root, "snapshots", f"upto={upto}-{uuid.uuid4().hex[:8]}")
    current.write.mode("error").parquet(path)
    fs, marker = _fs(spark, join_path(path, SNAPSHOT_MARKER))
    fs.create(marker, True).close()


def _maybe_compact(spark: SparkSession, root: str, resolve, every: int) -> None:
    covered, _ = latest_snapshot(spark, root)
    newest = _max_batch(spark, root)
    if newest > covered and newest - covered >= every:
        _snapshot(spark, root, resolve(spark, root), newest)


def current_orders(merged: DataFrame) -> DataFrame:
    """For each order, its distinct rows from the latest export holding it.

    The latest export per order is a grouped max (combined map-side), then a
    semi-join keeps that export's rows. Whole rows are shuffled once, by order and
    export, for both the join and the removal of repeats.
    """
    cols = SCHEMAS["order_details"].fieldNames()
    rows = merged.where(F.col("order_num").isNotNull()).select(*cols)
    latest = rows.groupBy("order_num").agg(F.max("exported_at").alias("exported_at"))
    return (rows.repartition("order_num", "exported_at").join(latest, ["order_num", "exported_at"], "left_semi")
            .select(*cols).distinct())


def resolve_orders(spark: SparkSession, root: str) -> DataFrame:
    """The current order table: newest snapshot plus later merged batches."""
    cols = SCHEMAS["order_details"].fieldNames()
    covered, snap = latest_snapshot(spark, root)
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(snap).select(*cols))
    newer = _log_since(spark, join_path(root, "merged"), covered)
    if newer is not None:
        parts.append(newer.select(*cols))
    if not parts:
        return spark.createDataFrame([], SCHEMAS["order_details"])
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return current_orders(rows)


def order_lines_upsert(spark: SparkSession, source_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Merge export batches into the current order table: a later export
    replaces every line of the orders it carries. Rows without an order number
    go to quarantine. Batch order and repeats do not change the result."""
    root = root or stream_root(spark, "order_lines_upsert", source_dir, "order_details")
    merged, bad = join_path(root, "merged"), join_path(root, "quarantine")
    ckpt = join_path(root, "checkpoint")

    def merge(df: DataFrame, batch_id: int) -> None:
        # The log may repeat rows, also those of a batch that is merged again: reading it drops them.
        df.where(F.col("order_num").isNotNull()).write.mode("append").parquet(join_path(merged, f"{BATCH}={batch_id}"))
        append_distinct(df.where(F.col("order_num").isNull()).withColumn(EXPORT_PERIOD, export_period()), bad)
        _mark_batch(spark, root, batch_id)

    rows = read_export_stream(spark, source_dir, "order_details", max_files_per_trigger)
    _run(rows.writeStream.option("checkpointLocation", ckpt).foreachBatch(merge)
         .trigger(availableNow=True).start())
    _maybe_compact(spark, root, resolve_orders, compact_every)
    return resolve_orders(spark, root)


def resolve_customers(spark: SparkSession, root: str) -> DataFrame:
    """Merged customer states: newest snapshot plus later batch states."""
    covered, snap = latest_snapshot(spark, root)
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(snap))
    newer = _log_since(spark, join_path(root, "states"), covered)
    if newer is not None:
        parts.append(newer.drop(BATCH))
    if not parts:
        raise FileNotFoundError(f"no customer states under {root}")
    states = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return cust.merge_customer_states(states)


def customer_dimension_upsert(spark: SparkSession, source_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
                              compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep the customer dimension current as order batches arrive.

    Each batch contributes one mergeable state row per customer it touches
    (earliest order date, newest row). States combine with min and max, which
    ignore order and repeats, so a late batch of old orders can move
    ``active_since`` earlier but never overwrites newer customer data.
    """
    root = root or stream_root(spark, "customer_dimension", source_dir, "order_details")
    states, ckpt = join_path(root, "states"), join_path(root, "checkpoint")

    def merge(df: DataFrame, batch_id: int) -> None:
        part = join_path(states, f"{BATCH}={batch_id}")
        cust.customer_state(df).write.mode("overwrite").parquet(part)
        _mark_batch(spark, root, batch_id)

    rows = read_export_stream(spark, source_dir, "order_details", max_files_per_trigger)
    _run(rows.writeStream.option("checkpointLocation", ckpt).foreachBatch(merge)
         .trigger(availableNow=True).start())
    _maybe_compact(spark, root, resolve_customers, compact_every)
    return cust.dimension_from_state(resolve_customers(spark, root)).select(*cust.DIM_CUSTOMER_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

DISTINCT_ORDER_ROWS_SQL = "SELECT DISTINCT * FROM order_details"

CURRENT_ORDERS_SQL = """
SELECT DISTINCT o.* FROM order_details o
JOIN (SELECT order_num, max(exported_at) AS exported_at FROM order_details
      WHERE order_num IS NOT NULL GROUP BY order_num) l
  ON o.order_num = l.order_num AND o.exported_at = l.exported_at
"""
