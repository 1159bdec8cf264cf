"""Secret scanning with corpus-wide ownership.

Candidate secrets are found in every text. Each candidate value is hashed and
counted over the whole corpus by the distinct repositories and owners that
hold it: a value many owners share is a widely copied example, a varied value
that few hold looks like a live credential.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm.common import documents, join_small, saved

# A value held by this many owners is an example, not somebody's credential.
EXAMPLE_OWNERS = 5
# Placeholders such as "xxxxxxxxxxxx" have fewer different characters than this.
VARIED_CHARACTERS = 6
# Matches are gathered in blocks of this many: an array that grows by one match at
# a time is copied each time, which is slow for a text with thousands of them.
BLOCK = 256


class Kind(NamedTuple):
    """One way to spot a secret: non-overlapping matches of ``pattern`` whose
    ``value`` group has at least ``shortest`` characters."""

    name: str
    pattern: str
    value: int
    shortest: int


ASSIGN = Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = Kind("access", "AKIA[A-Z0-9]+", 0, 18)
# Runs are maximal, so asking for the length at once finds the same ones.
HEX = Kind("hex", "[0-9a-f]{16,}+", 0, 16)
# A long token of mixed case with digits, without a telling name next to it.
BARE = Kind("bare", "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])[A-Za-z0-9_-]{24,}+", 0, 24)
NAMED_KINDS = [ASSIGN, ACCESS, HEX]


def _found(text: Column, kind: Kind) -> Column:
    """Spans of one kind: ``start, end`` in code points (end exclusive), the
    kind's name and the value's hash."""
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value))
    gaps = F.split(text, kind.pattern, -1)  # the text before, between and after the matches
    empty = F.expr("cast(array() as array<struct<start: int, end: int, kind: string, value: bigint, live: boolean>>)")

    def add(state: Column, hit: Column) -> Column:
        start = state["at"] + F.char_length(hit["gap"])
        end = start + F.char_length(hit["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        F.xxhash64(hit["value"]).alias("value"),
                        (F.size(F.array_distinct(F.split(hit["value"], ""))) >= VARIED_CHARACTERS).alias("live"))
        kept = F.when(F.char_length(hit["value"]) >= kind.shortest, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(kept, state["spans"]).alias("spans"))

    def add_block(matches: Column, state: Column, block: Column) -> Column:
        part = F.slice(matches, block * BLOCK + 1, F.lit(BLOCK))
        return F.aggregate(part, F.struct(state["at"].alias("at"), empty.alias("spans")), add,
                           lambda s: F.struct(s["at"].alias("at"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks")))

    def walk(matches: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK).cast("int"))
        start = F.struct(F.lit(0).alias("at"), F.array(empty).alias("blocks"))
        return F.aggregate(blocks, start, lambda state, block: add_block(matches, state, block), lambda s: F.flatten(s["blocks"]))

    matches = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("match"), values.alias("value"))
    walked = F.transform(F.array(matches), walk)[0]  # the matches are found once and walked in blocks
    return F.when(text.rlike(kind.pattern), walked).otherwise(empty)


def find_candidates(docs: DataFrame, key: str, text: str, repository: str, owner: str) -> DataFrame:
    """``key, repository, owner`` and ``found``, the candidate spans of each
    text by start and kind. A null text is empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = [*NAMED_KINDS, BARE]
    rows = docs.select(F.col(key).alias("key"), F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"),
                       *[_found(whole, k).alias(f"found_{k.name}") for k in kinds])
    return rows.select("key", "repository", "owner", F.concat(*[f"found_{k.name}" for k in kinds]).alias("found"))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each candidate value.

    A repository belongs to one owner, so its copies are folded first and each
    step passes on one row per task and group, however common a value is. A
    null owner or repository counts as one of its own.
    """
    held = candidates.select("owner", "repository", F.explode("found").alias("span")).select("owner", "repository", "span.value")
    return (held.distinct()
            .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def judge(candidates: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``key`` and ``spans`` of a saved candidate table: the named kinds always,
    bare tokens only if they look live; ``live`` says whether a span does.

    Owners alone decide: an owner's own key is often copied to many of its
    repositories, so their number doesn't tell an example from a leak. With fewer
    owners than ``example_owners`` every value counts as live, since masking an
    example does less harm than keeping a key.
    """
    spread = saved(ownership(candidates), "ownership")
    spans = join_small(candidates.select("key", F.explode("found").alias("span")).select("key", "span.*"), spread, ["value"])
    live = F.col("live") & (F.col("owners") < example_owners)
    order = F.array_position(F.lit([k.name for k in NAMED_KINDS] + [BARE.name]), F.col("kind")).cast("int")
    span = F.struct("start", order.alias("rank"), "end", "kind", live.alias("live"))
    return (spans.filter((F.col("kind") != BARE.name) | live)
            .groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("spans")))


def mask_live(docs: DataFrame, key: str, text: str, repository: str, owner: str, mask: str = "<secret>") -> DataFrame:
    """The same rows with every live-looking secret in ``text`` replaced by
    ``mask``. Overlapping spans are masked as one. Rows with the same ``key`` must
    have the same text."""
    judged = judge(saved(find_candidates(docs, key, text, repository, owner), "candidates"))
    live = judged.select(F.col("key").alias("_key"), F.filter("spans", lambda s: s["live"]).alias("_live")).filter(F.size("_live") > 0)

    def cut(state: Column, span: Column) -> Column:
        begins = span["start"] >= state["at"]
        kept = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(begins, F.concat(state["out"], kept, F.lit(mask))).otherwise(state["out"]).alias("out"))

    rest = F.aggregate("_live", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                       lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, F.char_length(F.col(text)))))
    marked = join_small(docs.withColumn("_key", F.col(key)), saved(live, "live"), ["_key"], "left", row_bytes=64 + 48 * F.size("_live"))
    masked = F.when(F.col("_live").isNull(), F.col(text)).otherwise(rest)
    return marked.withColumn(text, masked).select(*docs.columns)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, each document being a repository of its
    source: counts and a digest of the named kinds, all spans, and how many
    look live or are widely copied examples."""
    candidates = saved(find_candidates(documents(spark, source_dir), "doc_id", "text", "doc_id", "source"), "candidates")
    judged = saved(judge(candidates), "secrets")
    spans = F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string, live: boolean>>)"))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    named = F.filter("spans", lambda s: s["kind"] != BARE.name)
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind.name)
    return (join_small(candidates.select("key"), judged, ["key"], "left", row_bytes=64 + 48 * F.size("spans"))
            .withColumn("spans", spans)
            .select(F.col("key").alias("doc_id"),
                    *[of_kind(k).alias(f"n_{k.name}") for k in NAMED_KINDS],
                    F.sha2(listed(named), 256).alias("base_sha256"),
                    listed(F.col("spans")).alias("spans"),
                    count(lambda s: s["live"]).alias("n_live"),
                    count(lambda s: ~s["live"]).alias("n_example")))
