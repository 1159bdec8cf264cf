"""From raw documents to packed training sequences.

Each stage takes the session, what the stage before it kept and the folder with
the other tables, and returns what it keeps itself. All but the last return the
columns of ``documents``. ``run`` writes every stage's result and reads it back,
so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm import contamination, language, near_duplicates, packing, secrets
from cellarhouse.llm.common import documents, join_small, saved
from cellarhouse.session import join_path

SIMILAR_PERCENT = 80  # least similarity of documents of which only one is kept


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its language; drop those without a letter and
    those between two languages."""
    found = language.identify(docs, "text", language.fit(docs, "text", "lang"))
    known = found.filter((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous"))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, as ids may be null or repeated. They are
    written first, so that every later read finds the same keys."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the least id."""
    rows = with_row_key(docs)
    groups = near_duplicates.near_duplicates(rows, "_row", "text", SIMILAR_PERCENT)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = saved(groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row")).select("_row"), "kept")
    return join_small(rows, kept, ["_row"]).select(*docs.columns)


def with_text_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest of the text, for steps in which equal texts share the result."""
    return docs.withColumn("_text", F.md5(F.col("text").cast("binary")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a question of the folder's benchmark."""
    benchmark = spark.read.parquet(join_path(sf_dir, "benchmark.parquet"))
    rows = with_text_key(docs)
    leaks = contamination.find_questions(rows, "_text", "text", benchmark, "item_id", "text")
    return join_small(rows, saved(leaks.select("_text").distinct(), "leaks"), ["_text"], "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking secrets in the texts; widely copied examples stay."""
    masked = secrets.mask_live(with_text_key(docs), "_text", "text", "doc_id", "source").select(*docs.columns)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 token ids, with their documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.sequences(docs, "doc_id", "text", tokenizer)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
