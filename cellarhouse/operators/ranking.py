"""Ranking helpers that never funnel a whole table through one task.

``row_number() OVER (ORDER BY ...)`` without a partition runs in a single
task. ``global_row_number`` instead sorts with a range-partitioned exchange,
materialises the sorted rows once in the checkpoint folder (so partition
boundaries are stable), counts rows per partition and adds each partition's
offset: every task numbers only its own slice. ``top_k`` keeps the first k
rows with Spark's distributed take-ordered, then numbers those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarhouse.session import workspace

_ID_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order`` (which should be total)."""
    workspace(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _ID_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    with_part = sorted_rows.select("*", part.alias("_part"), pos.alias("_pos"))
    # One row per partition: small enough to broadcast whatever the data size.
    sizes = with_part.groupBy("_part").agg((F.max("_pos") + 1).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = with_part.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("int")) \
                   .drop("_mid", "_part", "_pos", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, name: str) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in column ``name``."""
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so a single ordered window over them is cheap.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
