"""Sharding along a Hilbert curve.

Each row is a point whose coordinates are its metadata columns, quantised so
that every step of a coordinate holds about as many rows. Rows are sorted by
their position on the Hilbert curve through that grid and the order is cut
into shards of equal bytes. Rows close on the curve are close in every
dimension, so each shard covers a narrow range of all of them and a filter on
any one skips most shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cellarhouse.llm.common import documents, running_totals


def curve_position(point: tuple[int, ...], bits: int) -> int:
    """Position of a grid point on the Hilbert curve (Skilling's transform)."""
    x = list(point)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(len(x)):
            if x[i] >> bit & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for bit in range(1, bits):
        if x[-1] >> bit & 1:
            flip ^= (1 << bit) - 1
    position = 0
    for bit in reversed(range(bits)):
        for value in x:
            position = position << 1 | ((value ^ flip) >> bit & 1)
    return position


def _as_number(df: DataFrame, dim: str) -> Column:
    """A number, date or timestamp column as a number that sorts as the column does."""
    return F.col(dim).cast("double") if isinstance(df.schema[dim].dataType, NumericType) else F.unix_micros(F.col(dim).cast("timestamp")).cast("double")


def _string_cuts(df: DataFrame, dim: str, steps: int) -> list[str]:
    """The values at which a string column passes each of its quantiles, fewer than
    ``steps``. Whole values are ranked, so it doesn't matter where they differ."""
    values = df.filter(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("value")).agg(F.count("*").alias("n"))
    ranked = running_totals(values, [F.col("value")], "n").select("value", F.col("size_before").alias("before"), "n")
    total = ranked.agg(F.sum("n")).first()[0] or 1
    passed = lambda rows: F.least(F.floor(rows * steps / F.lit(total)), F.lit(steps - 1))
    cuts = ranked.withColumn("times", passed(F.col("before") + F.col("n")) - passed(F.col("before"))).filter("times > 0")
    return [row["value"] for row in cuts.select("value", "times").collect() for _ in range(row["times"])]


def _steps(df: DataFrame, dims: list[str], bits: int) -> Iterator[Column]:
    """Each dimension's grid coordinate: the cut points at or below its value."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = {d: _as_number(df, d) for d in dims if not isinstance(df.schema[d].dataType, StringType)}
    found = df.agg(F.lit(0), *[F.percentile_approx(n, shares).alias(f"cuts_{i}") for i, n in enumerate(numbers.values())]).first()
    cuts = dict(zip(numbers, found[1:], strict=True))
    for d in dims:
        coordinate = F.lit(0)
        for cut in (cuts[d] if d in numbers else _string_cuts(df, d, 1 << bits)) or []:
            coordinate = coordinate + F.coalesce(numbers.get(d, F.col(d)) >= F.lit(cut), F.lit(False)).cast("int")
        yield coordinate


def shard_by_curve(df: DataFrame, dims: list[str], key: str, size: str, shards: int = 16, bits: int = 4) -> DataFrame:
    """Add ``curve`` (position on the Hilbert curve), ``shard`` and ``slot``.

    ``dims`` are number, string, date or timestamp columns; a null counts as
    the lowest value. Rows at one position are spread by a hash of ``key``, so
    a position that holds most rows is sorted and cut like any other. Shards
    are equal in summed ``size`` to within one row. ``slot`` numbers a shard's
    rows from 0 along the curve. An empty table stays empty.
    """
    cell = F.lit(0)
    for coordinate in _steps(df, dims, bits):
        cell = cell * (1 << bits) + coordinate
    # The grid is fixed by the parameters; its positions are one constant array.
    grid = ",".join(str(curve_position(p, bits)) for p in product(range(1 << bits), repeat=len(dims)))
    placed = df.withColumn("curve", F.split(F.lit(grid), ",")[cell].cast("int"))
    ahead = running_totals(placed, [F.col("curve"), F.xxhash64(key), F.col(key)], size)
    total = ahead.agg(F.max(F.col("size_before") + F.col(size))).first()[0] or 1
    share = (F.col("size_before") * shards / F.lit(total)).cast("int")
    cut = ahead.withColumn("shard", F.least(share, F.lit(shards - 1)))
    first = cut.groupBy("shard").agg(F.min("row_before").alias("_first"))  # one row per shard
    return (cut.join(F.broadcast(first), "shard")
            .withColumn("slot", F.col("row_before") - F.col("_first"))
            .drop("_first", "row_before", "size_before"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of equal bytes, cut along a curve through
    language, source and length. A null text has no bytes; each document
    counts one byte more, for its separator."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents(spark, source_dir).select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_by_curve(sized, ["lang", "source", "n_chars"], "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
