"""Near-duplicate documents by SetSketch.

A document is the set of its five-word shingles. Its sketch keeps, for each of
many hash functions, the least value over the set, cut to an exponentially
spaced scale. Sketches merge by their registers' maxima, and two sets agree in
a register about as often as their Jaccard similarity.

Documents whose registers agree in a band are candidates. A joint likelihood of
both sketches rules out pairs that are clearly less similar, and the rest is
confirmed on the full sets. Equal sets are folded into one first. In a band
value that many different sets share, each is compared with the most typical
one, and only pairs that can still be similar enough after that are compared
with each other; so a large group of near copies doesn't yield all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm.common import documents, in_small_batches, join_small, saved
from cellarhouse.llm.components import components
from cellarhouse.llm.rolling import mix, prefix, slices

WORDS = 5
PERCENT = 85  # least Jaccard similarity of linked documents
BAND_ROWS = 5  # registers in a band
MISSED = 1 / 400_000  # share of the pairs at exactly the limit that agree in no band
SCALE_BASE, SCALE_RATE, SCALE_TOP = 1.001, 20.0, (1 << 16) - 1
# Band values with more different sets than this are compared by way of a typical one.
SMALL_BUCKET = 12
# A pair is ruled out if its similarity is this much less likely (natural log)
# to reach the limit than to be what the sketches suggest: six standard errors.
UNLIKELY = 18.0

_WORD_SHIFTS = np.random.default_rng(7).integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(percent: int) -> int:
    """How many bands a similarity limit needs: 22 at 85 %, 33 at 80 %."""
    return max(1, int(np.ceil(np.log(MISSED) / np.log1p(-min(percent / 100, 0.999) ** BAND_ROWS))))


@cache
def _draws(size: int) -> np.ndarray:
    """The factors and summands of as many hash functions."""
    return np.random.default_rng(6).integers(0, 1 << 63, (2, size), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of a shorter text, one
    hash of all its words. Words lie between ASCII white space; A-Z count as a-z."""
    raw = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" ", np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    words = slices(prefix(raw), edges[::2], edges[1::2])
    runs = max(len(words) - WORDS + 1, min(len(words), 1))
    joined = np.full(runs, min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        joined += words[i:i + runs] * _WORD_SHIFTS[i]
    return np.unique(mix(joined))


def registers(items: np.ndarray, size: int) -> np.ndarray:
    """The SetSketch of a non-empty set of hashes, with ``size`` registers."""
    draws, least = _draws(size), np.full(size, np.iinfo(np.uint64).max)
    for at in range(0, len(items), 1024):
        np.minimum(least, (items[at:at + 1024, None] * draws[0] + draws[1]).min(axis=0), out=least)
    waits = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.0000001) / SCALE_RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(SCALE_BASE)) + SCALE_TOP // 2, 0, SCALE_TOP).astype(np.uint16)


def band_values(sketch: np.ndarray) -> np.ndarray:
    """One hash per band of registers."""
    rows = sketch.reshape(-1, BAND_ROWS).astype(np.uint64)
    return mix((rows * _WORD_SHIFTS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(len(rows), dtype=np.uint64)).view(np.int64)


def _can_be_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, limit: float) -> np.ndarray:
    """Whether a similarity of ``limit`` or more is not too unlikely, given two
    arrays of sketches and their sets' sizes."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (n_a / (n_a + n_b))[:, None]
    similar = np.concatenate([np.linspace(0, limit, 60, endpoint=False), np.linspace(limit, 1, 16)])
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)
    up, down = chance(share - (1 - share) * similar), chance(1 - share - share * similar)
    fit = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(np.clip(1 - up - down, 1e-9, 1))
    return fit[:, 60:].max(axis=1) >= fit.max(axis=1) - UNLIKELY


def sketch_documents(docs: DataFrame, key: str, text: str, percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, same`` (digest of the set), ``sketch`` and ``bands``;
    the last three are null for a text that is null or has no word."""
    size = bands_for(percent) * BAND_ROWS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row_key, row_text in zip(batch["key"], batch["text"], strict=True):
                items = shingles(row_text or "")
                if len(items):
                    own = registers(items, size)
                    rows.append((row_key, len(items), blake2b(items.tobytes(), digest_size=16).digest(), own.tobytes(), band_values(own)))
                else:
                    rows.append((row_key, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["key", "n_shingles", "same", "sketch", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return in_small_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))).mapInPandas(
        run, f"key {kind}, n_shingles long, same binary, sketch binary, bands array<long>")


def _full_sets(docs: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """``key`` and its sorted ``items`` for the documents in ``wanted``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "items": [shingles(t).view(np.int64) for t in batch["text"]]})

    kind = docs.schema[key].dataType.simpleString()
    rows = join_small(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), wanted, ["key"])
    return saved(in_small_batches(rows).mapInPandas(run, f"key {kind}, items array<long>"), "sets")


def _in_common(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b`` and their sets' sizes and overlap."""
    first, second = (sets.select(F.col("key").alias(s), F.col("items").alias(f"items_{s}")) for s in "ab")
    return pairs.select("a", "b").join(first, "a").join(second, "b").select(
        "a", "b", F.size("items_a").cast("long").alias("n_a"), F.size("items_b").cast("long").alias("n_b"),
        F.size(F.array_intersect("items_a", "items_b")).cast("long").alias("common"))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs that the joint likelihood of their sketches doesn't rule out."""
    size = bands_for(percent) * BAND_ROWS

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        as_rows = lambda s: np.frombuffer(b"".join(s), np.uint16).reshape(-1, size)
        return pd.Series(_can_be_similar(as_rows(a), as_rows(b), n_a.to_numpy(), n_b.to_numpy(), percent / 100))

    for s in "ab":
        pairs = pairs.join(sketches.select(F.col("key").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"n_{s}")), s)
    return pairs.filter(likely("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b")


def _pairs_by_typical(crowded: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """For band values that many sets share: each set's comparison with a typical
    one, and the pairs of others that may be similar nevertheless.

    Items that no other set here holds (``own``) can't be common to a pair. A
    set with too many of them has no partner at all. The typical set is the one
    with the least share of them. What two sets have in common is at most what
    both share with the typical set plus what both hold beyond it.
    """
    items = join_small(sets, crowded.select("key").distinct(), ["key"]).select("key", F.explode("items").alias("item"))
    own = (items.groupBy("item").agg(F.count("*").alias("n"), F.min("key").alias("key"))
           .filter("n = 1").groupBy("key").agg(F.count("*").alias("own")))
    sizes = sets.select("key", F.size("items").cast("long").alias("n")).join(own, "key", "left").fillna(0, ["own"])
    able = saved(crowded.join(sizes.filter((F.col("n") - F.col("own")) * 100 >= F.col("n") * percent), "key"), "able")
    typical = able.groupBy("band").agg(F.min(F.struct(F.col("own") / F.col("n"), "key"))["key"].alias("typical"))
    seen = able.join(typical, "band")
    compared = saved(_in_common(seen.select(F.col("key").alias("a"), F.col("typical").alias("b")).distinct(), sets), "compared")
    seen = saved(seen.join(compared.select(F.col("a").alias("key"), F.col("b").alias("typical"), "common", "n_b"), ["key", "typical"])
                 .withColumn("beyond", F.col("n") - F.col("common") - F.col("own"))
                 .withColumn("linked", F.col("common") * 100 >= (F.col("n") + F.col("n_b") - F.col("common")) * percent), "seen")
    enough = lambda common, sizes_: common * (100 + percent) >= sizes_ * percent
    best = seen.groupBy("band").agg(F.max("beyond").alias("most_beyond"), F.min("n").alias("least_n"))
    open_ = (seen.filter(~F.col("linked")).join(best, "band")
             .filter(enough(F.col("common") + F.least("beyond", "most_beyond"), F.col("n") + F.col("least_n"))))
    side = lambda rows, s: rows.select("band", *[F.col(c).alias(f"{c}_{s}") for c in ("key", "n", "common", "beyond", "linked")])
    bound = F.least("common_a", "common_b") + F.least("beyond_a", "beyond_b")
    once = (F.col("key_a") < F.col("key_b")) | (F.col("linked_b") & (F.col("key_a") != F.col("key_b")))
    others = side(open_, "a").join(side(seen, "b"), "band").filter(once & enough(bound, F.col("n_a") + F.col("n_b")))
    return compared, others.select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str, text: str, percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, component_id`` of every row: the least key that is
    reachable over links between documents whose shingle sets have a Jaccard
    similarity of at least ``percent``.

    Documents without a word are linked with nothing. ``key`` should be unique;
    rows that repeat a key and text get the same result. The lower the limit,
    the more bands there are and the larger are the sketches.
    """
    sketches = saved(sketch_documents(docs, key, text, percent), "sketches")
    folded = saved(sketches.filter("same is not null").groupBy("same").agg(F.min("key").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "folded")
    members = join_small(sketches, folded, ["same"], "left").withColumn("first", F.coalesce("first", "key"))
    bands = members.filter(F.col("key") == F.col("first")).select("key", F.explode("bands").alias("band"))
    shared = saved(bands.groupBy("band").agg(F.count("*").alias("sharing")).filter("sharing > 1"), "shared")
    candidates = saved(join_small(bands, shared, ["band"], row_bytes=32), "candidates")
    few = candidates.filter(F.col("sharing") <= SMALL_BUCKET)
    crowded = saved(candidates.filter(F.col("sharing") > SMALL_BUCKET).select("band", "key"), "crowded")

    a, b = (few.select("band", F.col("key").alias(s)) for s in "ab")
    pairs = a.join(b, "band").filter("a < b").select("a", "b").distinct()
    likely = saved(_likely(pairs, sketches, percent), "likely")
    wanted = saved(likely.select("a").union(likely.select("b")).union(crowded.select("key")).toDF("key").distinct(), "wanted")
    sets = _full_sets(docs, key, text, wanted)
    compared, others = _pairs_by_typical(crowded, sets, percent)
    found = _in_common(likely.union(_likely(others, sketches, percent)).distinct(), sets).union(compared)
    links = found.filter(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent)
    groups = components(links.select("a", "b")).select(F.col("node").alias("first"), "component")
    return (join_small(members.select("key", "n_shingles", "first"), saved(groups, "groups"), ["first"], "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "first").alias("component_id")))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; the least id of each is kept."""
    found = near_duplicates(documents(spark, source_dir), "doc_id", "text")
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
