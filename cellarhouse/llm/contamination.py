"""Finding benchmark questions in training documents, also re-parameterised ones.

Texts are brought to templates: numbers, names and units become typed slots
that remember their value. Windows of template words are joined by hash with
those of the benchmark. A document holds a question if it has most of the
question's windows and fills the slots consistently: one value in the question
always corresponds to one value in the document. This is judged per occurrence,
as a document can hold a question several times with different values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarhouse.llm.common import documents, join_small, saved
from cellarhouse.session import join_path

WINDOW = 8  # template words
LEAST_SHARE = 0.5  # of a question's windows
LEAST_CONSISTENT = 0.8  # of the question's slot values
SHIFT = 8  # words by which parts of an occurrence may be moved, at most; half of it for certain
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "mile", "miles", "mg", "g", "kg", "lb", "pounds", "tons",
         "ml", "l", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "mph", "dollars", "euros", "cents", "percent", "degrees", "watts", "volts"]


def template_words(text: Column) -> Column:
    """The words of a text without case and punctuation. A number, a unit after
    a number and a name are ``#kind=value``.

    Every capitalised word counts as a name, and so does every first word of a
    sentence: whether it is one can't be told there, and the same word must
    become the same slot whatever else a text says.
    """
    plain = F.translate(text, "#=", "  ")
    plain = F.regexp_replace(plain, r"(?<![\p{L}\p{N}])(\p{Lu}\p{Ll}+|(?<=[.?!:]\s{1,2})\p{Ll}{2,})", " #name=$1")
    plain = F.regexp_replace(F.lower(plain), r"(?<=\d)[.,](?=\d)", "_")
    plain = F.regexp_replace(plain, r"(?<![\p{L}\d_])(\d[\d_]*)(?![\p{L}\d_])", " #number=$1 ")
    plain = F.regexp_replace(plain, rf"(#number=\S+\s+)({'|'.join(UNITS)})\b", "$1#unit=$2")
    return F.split(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}#=_]+", " ")), " ")


def _windows(rows: DataFrame, lengths: list[int | Column], with_slots: bool) -> DataFrame:
    """``key, at, window`` for each run of template words in ``words`` that has
    one of the ``lengths``, and its length and the values of its slots if asked for."""
    template = F.transform("words", lambda w: F.when(w.startswith("#"), F.substring_index(w, "=", 1)).otherwise(w))
    rows = rows.withColumn("template", template)

    def runs(length: Column) -> Column:
        def each(i: Column) -> Column:
            fields = [i.alias("at"), F.xxhash64(F.slice("template", i + 1, length)).alias("window")]
            if with_slots:
                fields += [length.alias("length"), F.filter(F.slice("words", i + 1, length), lambda w: w.startswith("#")).alias("slots")]
            return F.struct(*fields)

        starts = F.when(F.size("template") >= length, F.sequence(F.lit(0), F.size("template") - length))
        return F.coalesce(F.transform(starts, each), F.array().cast(_runs_type(with_slots)))

    # The outer form, as for the plain one Spark also filters on the array, which makes it twice.
    found = F.concat(*[runs(n if isinstance(n, Column) else F.lit(n)) for n in lengths])
    return rows.select("key", F.explode_outer(found).alias("run")).select("key", "run.*").dropna(subset="window")


def _runs_type(with_slots: bool) -> str:
    return f"array<struct<at: int, window: bigint{', length: int, slots: array<string>' if with_slots else ''}>>"


def _questions(items: DataFrame) -> DataFrame:
    """``item, item_at, window, length, item_slots, exact`` of the benchmark's
    ``key, words``. An item shorter than a window is one window of its own length.

    Slots alone would match any list of numbers or names. Such windows count only
    for an item that has no others. That item is ``exact``, as is a short one: too
    few words are left to tell a question with other values from a common phrase.
    """
    items = items.filter(F.col("words")[0] != "")
    length = F.least(F.size("words"), F.lit(WINDOW))
    telling = (F.col("length") == WINDOW) & (F.size("slots") < WINDOW)
    rows = (_windows(items, [length], True).withColumn("telling", telling)
            .withColumn("exact", ~F.max("telling").over(Window.partitionBy("key")))
            .filter(F.col("telling") | F.col("exact")).drop("telling"))
    # The first word is a slot only if a text has it capitalised or after a full stop.
    plain = items.withColumn("words", F.transform("words", lambda w, i: F.when(i == 0, F.replace(w, F.lit("#name="), F.lit(""))).otherwise(w)))
    first = _windows(plain, [length], True).filter("at = 0").join(rows.filter("at = 0").select("key", "exact"), "key")
    return (rows.unionByName(first).dropDuplicates(["key", "at", "window"])
            .withColumnsRenamed({"key": "item", "at": "item_at", "slots": "item_slots"}))


def _occurrences(hits: DataFrame) -> DataFrame:
    """``hits`` by the ``place`` of the occurrence they may belong to: those at
    one exact offset, those at nearly one offset (words may be missing or added),
    and all of the document (for a question that was taken apart).

    In a place each window of the question counts once. If its template repeats,
    the match in the longest unbroken run is the one that belongs there.
    """
    line = Window.partitionBy("key", "item", "offset")
    runs = (hits.withColumn("offset", F.col("at") - F.col("item_at"))
            .withColumn("run", F.col("item_at") - F.row_number().over(line.orderBy("item_at")))
            .withColumn("length", F.count("*").over(Window.partitionBy("key", "item", "offset", "run"))))
    near = lambda moved: F.floor((F.col("offset") + moved) / SHIFT)
    places = [F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at"))
              for kind, at in enumerate([F.col("offset"), near(0), near(SHIFT // 2), F.lit(0)])]
    return (runs.withColumn("place", F.explode(F.array(*places)))
            .groupBy("key", "item", "windows", "exact", "place", "item_at")
            .agg(F.max(F.struct("length", "offset", "item_slots", "slots")).alias("hit"))
            .select("key", "item", "windows", "exact", "place", "hit.item_slots", "hit.slots"))


def _consistent(hits: DataFrame) -> DataFrame:
    """``key, item, same_values`` if any one occurrence has enough of the
    question's windows and fills its slots consistently."""
    whole = (_occurrences(hits).withColumn("held", F.count("*").over(Window.partitionBy("key", "item", "place")))
             .filter(F.col("held") >= F.col("windows") * LEAST_SHARE))
    # The outer form keeps questions without a slot.
    slots = (whole.select("key", "item", "exact", "place", F.explode_outer(F.arrays_zip("item_slots", "slots")).alias("slot"))
             .select("key", "item", "exact", "place", "slot.*"))
    return (slots.groupBy("key", "item", "exact", "place", "item_slots")
            .agg(F.count_distinct("slots").alias("values"), F.min(F.col("slots") == F.col("item_slots")).alias("same"))
            .groupBy("key", "item", "exact", "place")
            .agg(F.avg(F.when(F.col("item_slots").isNotNull(), (F.col("values") == 1).cast("int"))).alias("consistent"),
                 F.coalesce(F.min("same"), F.lit(True)).alias("same"))
            .filter((F.coalesce("consistent", F.lit(1.0)) >= LEAST_CONSISTENT) & (F.col("same") | ~F.col("exact")))
            .groupBy("key", "item").agg(F.max("same").alias("same_values")))


def find_questions(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """One row per document and benchmark item that it holds: ``key, item,
    share`` of the item's windows found, ``same_values`` (false if the question
    was re-parameterised).

    Items with fewer than eight words are found with their own values only, and
    wherever these words follow each other. Null texts and those without a word
    have no match. ``item`` should be unique; rows with the same ``key`` must have the
    same text and are one document.
    """
    words = lambda df, name, content: df.select(F.col(name).alias("key"), template_words(F.col(content)).alias("words"))
    asked = saved(_questions(words(benchmark, item, item_text)), "questions")
    lengths = sorted(row.length for row in asked.select("length").distinct().collect()) or [WINDOW]
    total = saved(asked.groupBy("item").agg(F.count_distinct("item_at").alias("windows")), "question_sizes")
    enough = lambda hits: join_small(hits.groupBy("key", "item").agg(F.count("*").alias("found")), total, ["item"]).filter(
        F.col("found") >= F.col("windows") * LEAST_SHARE)

    met = join_small(_windows(words(docs, key, text), lengths, False), asked.select("window", "item", "item_at"), ["window"])
    likely = saved(enough(met.select("key", "item", "item_at").distinct()), "likely")
    suspects = saved(likely.select("key").distinct(), "suspects")
    again = join_small(docs.withColumn("key", F.col(key)).select("key", F.col(text).alias("text")), suspects, ["key"]).dropDuplicates(["key"])
    filled = join_small(_windows(words(again, "key", "text"), lengths, True).drop("length"), asked, ["window"], row_bytes=256)
    held = _consistent(join_small(filled, likely, ["key", "item"]))
    return (likely.join(held, ["key", "item"])
            .select(F.col("key").alias(key), F.col("item").alias(item), (F.col("found") / F.col("windows")).alias("share"), "same_values"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold a question of the folder's ``benchmark`` table."""
    benchmark = spark.read.parquet(join_path(source_dir, "benchmark.parquet"))
    return find_questions(documents(spark, source_dir), "doc_id", "text", benchmark, "item_id", "text")
