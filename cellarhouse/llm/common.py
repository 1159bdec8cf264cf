"""Helpers the corpus operators share: written intermediate tables, joins
that broadcast only what was measured, and running totals without a single
ordered task."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarhouse.session import join_path, workspace

# A lookup side is broadcast only if its counted rows fit in this many bytes.
BROADCAST_BYTES = 32 * 1024 * 1024
# Python workers get their rows in batches of about this many bytes.
BATCH_BYTES = 4 * 1024 * 1024
# A task that writes texts holds one row group of about this many bytes.
ROW_GROUP_BYTES = 16 * 1024 * 1024
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in these bits


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(join_path(source_dir, "documents.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Cuts the lineage: later steps read the written rows, so they survive lost
    executors and agree on values that depend on how rows were partitioned.
    """
    path = join_path(workspace(df.sparkSession), f"{name}-{uuid4().hex}")
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``saved``, but dealt into buckets by ``key``: later joins on it move
    only their other side, so that texts are shuffled once however many joins
    there are."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key)
     .option("parquet.block.size", ROW_GROUP_BYTES).option("path", join_path(workspace(spark), table)).saveAsTable(table))
    return spark.table(table)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` itself, for a step in Python on whole texts: from now on the session
    hands them to Python by size and not by number of rows, and writes tables in
    small row groups, so that a task's memory doesn't grow with the length of the
    texts. Both settings stay, as ``df`` is only computed later."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    df.sparkSession.conf.set("parquet.block.size", ROW_GROUP_BYTES)
    return df


def join_small(left: DataFrame, right: DataFrame, on: list[str] | Column, how: str = "inner",
               row_bytes: int | Column = 64) -> DataFrame:
    """Join with ``right`` broadcast if its measured size is small, else shuffled.

    ``row_bytes`` bounds a row of ``right``: a number, or a column where rows hold
    arrays or texts. ``right`` is measured first, so it should be a saved table
    or cheap to scan.
    """
    each = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    if (right.agg(F.sum(each)).first()[0] or 0) <= BROADCAST_BYTES:
        right = F.broadcast(right)
    return left.join(right, on, how)


def running_totals(df: DataFrame, order: list[Column], size: str) -> DataFrame:
    """Add ``row_before`` and ``size_before``: rows and summed ``size`` ahead of
    each row in ``order``.

    Rows are sorted with a range exchange and written, each partition sums its
    own slice, and the partitions' totals (one row each) give the offsets.
    """
    placed = saved(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("_part", F.shiftright("_at", _POSITION_BITS))
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count("*").alias("_rows"), F.sum(size).alias("_size"))
               .select("_part", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows_ahead"),
                       F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_size_ahead")))
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
            .join(F.broadcast(offsets), "_part")
            .withColumn("row_before", F.col("_rows_ahead") + F.col("_at").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
            .withColumn("size_before", F.col("_size_ahead") + F.col("_within"))
            .drop("_at", "_part", "_within", "_rows_ahead", "_size_ahead"))
