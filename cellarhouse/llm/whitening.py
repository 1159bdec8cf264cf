"""Whitening of embeddings, with their covariance counted exactly.

Entries become whole numbers. Each dimension's numbers are shifted to start at
zero and cut into bit planes, and each plane is packed across the rows into 64-bit
words. The sum of products of two dimensions is then the weighted count of bits
that two planes have in common. As everything is counted, the covariance doesn't
depend on how the rows were partitioned, and no digit is lost before the
eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm.common import in_small_batches
from cellarhouse.session import join_path

SCALE, ORIGIN = 1024, 100_000  # an entry c is counted as floor(SCALE * c) + ORIGIN
COMPONENTS = 8
_LARGEST = 2.0 ** 61  # numbers beyond it count as it
_LIMB = 40  # bits of a sum that one column of a partial result carries
_LIMBS = 4


class Whitening(NamedTuple):
    rows: int
    width: int  # entries of a vector
    sums: np.ndarray  # of the whole numbers, by dimension (Python integers)
    directions: np.ndarray  # components x dimensions: what a centred vector is multiplied with
    explained: np.ndarray  # each component's share of all variance
    identity_error: float  # largest difference between the whitened covariance and the identity


def _whole(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors' entries as whole numbers, one row each."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(entries * SCALE), -_LARGEST, _LARGEST).astype(np.int64) + ORIGIN


def _common_bits(numbers: np.ndarray) -> np.ndarray:
    """Sums of products of any two columns of non-negative numbers (Python
    integers): planes are ANDed, their common bits counted and weighted."""
    widths = [int(top).bit_length() for top in numbers.max(axis=0)]
    of = np.repeat(np.arange(len(widths)), widths)
    bit = np.concatenate([np.arange(w) for w in widths]).astype(np.int64)
    planes = np.packbits((numbers.T[of] >> bit[:, None] & 1).astype(np.uint8), axis=1)
    planes = np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)
    counts = np.zeros((len(of), len(of)), np.int64)
    for i, plane in enumerate(planes):
        counts[i, i:] = counts[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    small = 2 * max(widths, default=0) + len(numbers).bit_length() < 63
    weights = np.array([1 << int(b) for b in bit], np.int64 if small else object)
    total = np.zeros((len(widths), len(widths)), object)
    starts = np.flatnonzero(np.diff(of, prepend=-1))
    if len(of):
        by_row = np.add.reduceat(counts * weights[:, None] * weights, starts, axis=0)
        total[np.ix_(of[starts], of[starts])] = np.add.reduceat(by_row, starts, axis=1).astype(object)
    return total


def _products(numbers: np.ndarray) -> np.ndarray:
    """Exact sums of products of any two columns. A last column of ones is added, so
    the last row holds the columns' sums and the number of rows."""
    low = numbers.min(axis=0)
    shifted = _common_bits(np.column_stack([numbers - low, np.ones(len(numbers), np.int64)]))
    low = np.append(low, 0).astype(object)
    sums = shifted[-1]
    return shifted + np.outer(low, sums) + np.outer(sums, low) + np.outer(low, low) * len(numbers)


def usable(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there and holds neither nulls nor numbers that are
    not finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return df.filter(F.col(vector).isNotNull() & F.forall(vector, lambda c: F.coalesce(finite(c), F.lit(False))))


def fit(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from all usable vectors.

    Vectors of another length than the most frequent one can't be compared and are
    left out. Components without variance are left out as well, so there are none
    for an empty table or equal vectors. The driver gets one sum for each pair of
    dimensions, however many rows there are.
    """
    vectors = usable(df, vector).select(F.col(vector).alias("vector"))
    common = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    if not width:
        return Whitening(0, 0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), 0.0)
    limbs = [f"limb_{i}" for i in range(_LIMBS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            if batch.num_rows:
                total += _products(_whole(batch.column("vector"), width))
        if total[-1, -1]:
            cells = total[np.triu_indices(width + 1)]
            split = [cells >> _LIMB * i & (1 << _LIMB) - 1 for i in range(_LIMBS - 1)] + [cells >> _LIMB * (_LIMBS - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), *(pa.array(s.astype(np.int64)) for s in split)], names=["cell", *limbs])

    partial = in_small_batches(vectors.filter(F.size("vector") == width)).mapInArrow(count, "cell long, " + ", ".join(f"{n} long" for n in limbs))
    cells = partial.groupBy("cell").agg(*[F.sum(n).alias(n) for n in limbs]).toPandas().sort_values("cell")
    products = np.zeros((width + 1, width + 1), object)
    products[np.triu_indices(width + 1)] = sum(cells[n].to_numpy().astype(object) * (1 << _LIMB * i) for i, n in enumerate(limbs))
    return _components(np.triu(products) + np.triu(products, 1).T, components)


def _components(products: np.ndarray, components: int) -> Whitening:
    rows, sums = int(products[-1, -1]), products[-1, :-1]
    centred = rows * products[:-1, :-1] - np.outer(sums, sums)  # rows squared times the covariance, exactly
    covariance = (centred / rows / rows).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > values.max() * len(values) * np.finfo(float).eps][:components]
    vectors = vectors[:, order] * np.sign(vectors[np.abs(vectors[:, order]).argmax(axis=0), order])
    directions = (vectors / np.sqrt(values[order])).T
    error = np.abs(directions @ covariance @ directions.T - np.eye(len(order))).max(initial=0)
    return Whitening(rows, len(sums), sums, directions, values[order] / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(df: DataFrame, key: str, vector: str, model: Whitening) -> DataFrame:
    """``key``, ``whitened`` (one number for each component) and ``deviation`` for every
    usable vector of the model's length.

    ``deviation`` is the exact squared distance from the mean times the squared number
    of rows; null beyond 38 digits. Keys may be null or repeated.
    """
    kind = df.schema[key].dataType.simpleString()
    middle = np.array([s // model.rows for s in model.sums], np.int64)  # n * x - sums = n * (x - middle) - rest
    rest = np.array([s % model.rows for s in model.sums], object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _whole(batch.column("vector"), model.width) - middle
            largest = int(np.abs(apart).max(initial=0))
            exact = apart if largest * max(largest, model.rows) * model.width < 1 << 63 else apart.astype(object)
            squares = (exact * exact).sum(axis=1).astype(object)
            mixed = (exact * rest.astype(exact.dtype)).sum(axis=1).astype(object)
            deviation = model.rows ** 2 * squares - 2 * model.rows * mixed + (rest * rest).sum()
            whitened = (apart - (rest / model.rows).astype(np.float64)) @ model.directions.T
            offsets = np.arange(len(apart) + 1, dtype=np.int32) * len(model.directions)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(offsets, whitened.ravel()),
                 pa.array([d if d < 10 ** 38 else None for d in deviation], pa.decimal128(38, 0))], names=["key", "whitened", "deviation"])

    rows = usable(df, vector).filter(F.size(vector) == model.width).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    return (in_small_batches(rows).mapInArrow(project, f"key {kind}, whitened array<double>, deviation decimal(38,0)")
            .withColumnRenamed("key", key))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on the eight components with most variance, one row for each.
    ``deviation`` is null where it doesn't fit a long."""
    vectors = spark.read.parquet(join_path(source_dir, "embeddings.parquet"))
    model = fit(vectors, "embedding")
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (whiten(vectors, "vec_id", "embedding", model)
            .select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "of"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "of.whitened", "of.explained",
                    F.lit(model.identity_error).alias("identity_error")))
