"""Mixing sources to target weights.

Each source's words are counted once. The target weights share out the words of
the mix, and a source's target divided by its words is its repetition rate. Every
document is emitted as often as the rate's whole part says, and once more with
the rate's fraction as probability, drawn from a hash of its key, so that reruns
give the same mix.

A document that holds much of its source would make one such draw miss the target
by far. The last copy of a document longer than a ``STEPS``-th of its source is
therefore drawn in equal pieces: the expected share of them, rounded up or down by
the draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm.common import documents, join_small, running_totals, saved

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order, repeating
MIX_SHARE = 1.5  # words of the mix for each word of all documents
MOST_COPIES = 2.0  # a source's target stops at this many times its words
STEPS = 10_000
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, mix_share: float = MIX_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows with ``source`` and ``size``.

    Sources are weighted in code-point order, null last. What the targets that stop at
    ``most`` times their source leave over is shared out again by weight, until none
    is above. Only totals over all sources reach the driver. ``mix_share`` must not be
    above ``most``.
    """
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = running_totals(totals, [F.col("source").asc_nulls_last()], "source_size")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("row_before") % len(weights) + 1).cast("int"))
    shared = saved(ranked.select("source", "source_size", weight.alias("weight")), "weights")
    stop, level, before = most * F.col("source_size"), 0.0, -1.0
    words = mix_share * (shared.agg(F.sum("source_size")).first()[0] or 0)
    while level > before:
        below = F.lit(level) * F.col("weight") < stop
        full, open_weight = shared.agg(F.sum(F.when(~below, stop)), F.sum(F.when(below, F.col("weight")))).first()
        level, before = (words - (full or 0)) / open_weight if open_weight else level, level
    return shared.select("source", "source_size", F.least(F.lit(level) * F.col("weight"), stop).alias("target"))


def _draw(key: str) -> Column:
    """A number from 0 to below 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 52)) / (1 << 52)


def plan_mix(docs: DataFrame, key: str, text: str, source: str, steps: int = STEPS) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target``, ``copies`` (whole ones) and ``part``, the
    words of the last, partial copy, to ``docs``.

    A null text has no words. Rows with the same key are drawn alike, null keys too.
    Existing columns of these names are replaced.
    """
    added = ("size", "source_size", "target", "copies", "part")
    sized = docs.drop(*(c for c in added if c not in (key, text, source))).withColumn(
        "size", F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long"))
    targets = saved(source_targets(saved(sized.select(F.col(source).alias("source"), "size"), "sizes")), "targets")
    matched = join_small(sized, targets.withColumnRenamed("source", "_source"), F.col(source).eqNullSafe(F.col("_source")), row_bytes=F.lit(64) + F.coalesce(F.octet_length("_source"), F.lit(0)))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    pieces = F.greatest(F.ceil(F.col("size") * steps / F.col("source_size")), F.lit(1))
    drawn = F.floor((rate - F.floor(rate)) * pieces + _draw(key))
    return matched.withColumn("copies", F.floor(rate)).withColumn(
        "part", F.when(F.col("size") > 0, F.round(drawn * F.col("size") / pieces)).otherwise(0).cast("long")).drop("_source")


def mix_sources(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """The mix itself: the columns of ``docs`` and ``copy`` (from 0), one row for each
    copy. A partial copy's text is its first words. Documents without words add nothing."""
    planned = plan_mix(docs, key, text, source).filter("size > 0")
    partial = F.col("part") > 0
    last = (F.col("copies") + partial.cast("long")).cast("int")
    copied = planned.filter(last > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), last - 1)))
    cut = (F.col("copy") == F.col("copies")) & (F.col("part") < F.col("size"))
    head = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"({_WORD}[\x20\x09-\x0D]*)")), F.lit(1), F.col("part").cast("int")), "")
    return copied.withColumn(text, F.when(cut, head).otherwise(F.col(text))).select(*docs.columns, "copy")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    planned = plan_mix(documents(spark, source_dir).select("doc_id", "source", "text"), "doc_id", "text", "source")
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))
