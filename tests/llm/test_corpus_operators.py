"""Corpus operators against brute force on small rows, odd ones included.

All texts, credentials and benchmark questions here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from importlib.resources import files
from textwrap import fill

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellarhouse.llm import contamination, fingerprints, language, licenses, near_duplicates, packing, repeats, secrets, sharding, token_counts
from cellarhouse.llm.components import components
from cellarhouse.llm.words import encoder

WORDS = ["vine", "cask", "Été", "cellar", "oak", "press", "42", "harvest,", "la", "der", "bottle.", "über", "the"]
TABLE = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", str(rng.random())[2:5]]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base, shared = prose(rng, 300), prose(rng, 90)
    out: dict[int, str | None] = {0: None, 1: "", 2: "   ", 3: "word", 4: "a b c d", 5: "a b c d", 6: "x" * 3000, 7: "…!?"}
    for i in range(10, 40):  # near copies of one text, changed in more and more places
        words = base.split()
        for _ in range((i - 10) // 2):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        out[i] = " ".join(words)
    for i in range(40, 60):
        out[i] = f"{prose(rng, rng.randrange(1, 200))} {shared if i % 2 else ''} {prose(rng, 30)}"
    out[60] = prose(rng, 9000)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", len(t or "")) for k, t in texts.items()]
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame(rows, TABLE).withColumns({"key": F.lit("k"), "band": F.lit(1), "size_": F.lit(1), "window": F.lit(2)})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


def test_curve_visits_every_cell_in_single_steps():
    cells = sorted(((a, b, c) for a in range(8) for b in range(8) for c in range(8)), key=lambda p: sharding.curve_position(p, 3))
    assert sorted(sharding.curve_position(p, 3) for p in cells) == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a, b, strict=True)) == 1 for a, b in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(docs, empty):
    sized = docs.withColumn("size", F.length(F.coalesce("text", F.lit(""))) + 1)
    got = sharding.shard_by_curve(sized, ["lang", "source", "n_chars"], "doc_id", "size", shards=4).toPandas()
    assert len(got) == sized.count()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sums = got.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() <= 2 * got["size"].max()
    assert sharding.shard_by_curve(empty.withColumn("size", F.lit(1)), ["lang", "n_chars"], "doc_id", "size").count() == 0


def test_secrets_are_judged_by_their_owners(spark, empty):
    copied, own = "Zk3" * 6 + "pQ9x", "b7db7aa4a5fcc78305"
    rows = [(i, f"é token = {copied}!", f"s{i}") for i in range(6)] + [(9, f"password={own} and password={own}", "s1"), (10, None, "s1"), (11, "token=short", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = {r.doc_id: r.text for r in secrets.mask_live(table, "doc_id", "text", "doc_id", "source").collect()}
    assert masked == {**{i: t for i, t, _ in rows}, 9: "<secret> and <secret>"}
    assert secrets.mask_live(empty, "doc_id", "text", "doc_id", "source").count() == 0


def test_encoder_equals_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), encoder(path)
    odd = ["don't stop's I'LL it''s 12½ ﬁ", "İstanbul ΑΣ", "a<|endoftext|>b", "x\x1cy\0z", "日本語 한국어", "é ö.,!", "'s't"]
    for text in [t for t in texts.values() if t is not None] + odd:
        assert np.frombuffer(own(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_filter_on_site_or_length_skips_most_shards(spark):
    # Made-up addresses that share their first letters, or differ in the scheme alone.
    rng = random.Random(3)
    rows = [(i, f"{rng.choice(['http', 'https'])}://www.wine-shop-{rng.randrange(40):02}.example/", rng.randrange(10_000)) for i in range(4000)]
    pages = spark.createDataFrame(rows, "doc_id long, site string, n_chars long").withColumn("size", F.lit(1))
    got = sharding.shard_by_curve(pages, ["site", "n_chars"], "doc_id", "size").toPandas()
    ranges = got.groupby("shard").agg(first=("site", "min"), last=("site", "max"), low=("n_chars", "min"), high=("n_chars", "max"))
    read = [((ranges["first"] <= site) & (ranges["last"] >= site)).sum() for site in got["site"].unique()]
    assert np.mean(read) <= 7
    assert np.mean([((ranges["low"] <= n) & (ranges["high"] >= n)).sum() for n in range(0, 10_000, 100)]) <= 7


def test_documents_without_a_key_are_packed_in_many_groups(spark):
    pieces = spark.range(120_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("start"),
                                         (F.col("id") % 90 + 1).alias("length"), F.col("id").alias("ids_crc32"))
    sizes = [r["count"] for r in packing.pack(pieces, "doc_id").groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert sum(sizes) == 120_000 and len(sizes) == 3 and max(sizes) < 50_000


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    filled = packing.sequences(docs, "doc_id", "text", path, window=256).collect()
    assert len({row.sequence_id for row in filled}) == len(filled)
    found = defaultdict(dict)
    for row in filled:
        assert len(row.ids) <= 4 * 256
        at = 0
        for part in row.parts:
            assert part.offset == at
            found[part.doc_id][part.start] = row.ids[4 * at:4 * (at := at + part.length)]
    for key, text in texts.items():
        assert b"".join(v for _, v in sorted(found[key].items())) == encoder(path)(text or "") + (2).to_bytes(4, "little")


def test_packed_pieces_fill_windows_without_gaps(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(docs, "doc_id", "text", path, window=256).drop("ids").cache()
    packed = packing.pack(pieces, "doc_id", window=256).toPandas()
    assert len(packed) == pieces.count()
    for _, window in packed.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == [0, *window["length"].cumsum()[:-1]] and window["length"].sum() <= 256
    assert packing.sequences(empty, "doc_id", "text", path).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(1)
    lengths, open_ = sorted((rng.randrange(1, 101) for _ in range(500)), reverse=True), []
    for length, name, offset in zip(lengths, *packing.best_fit(lengths, 100), strict=True):
        fits = [room for room in open_ if room >= length]
        assert offset == 100 - min(fits, default=100)
        if fits:
            open_.remove(min(fits))
        open_.append(100 - offset - length)


def test_edited_counts_equal_counting_anew(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer, rng = token_counts.load_tokenizer(path), random.Random(3)
    for text in [*texts.values(), "a  b\n\n c 's" * 300]:
        text = text or ""
        tree = token_counts.CountTree.of(text, tokenizer)
        for _ in range(12):
            text, _ = tree.edit(text, rng.randrange(len(text) + 2), rng.randrange(60), rng.choice(["", " ", "  \n", "'s new", "x" * 700]), tokenizer)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(tokenizer.encode_ordinary(text)))
    edits = F.array(F.struct(F.lit(3).alias("start"), F.lit(2).alias("removed"), F.lit("new ").alias("inserted")))
    counted = token_counts.count_tokens(docs.select("doc_id", "text"), "text", path).withColumn("edits", F.when(F.col("doc_id") > 5, edits))
    for row in token_counts.apply_edits(counted, "doc_id", "text", "edits", path).collect():
        assert row.tree.tokens[1] == len(tokenizer.encode_ordinary(row.text))


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(" ".join(words), " ".join(words)), (" ".join(words), " ".join(words[:380])), (" ".join(words), " ".join(words[200:] + words[:200])),
            (" ".join(words), " ".join(f"v{i}" for i in range(400))), (None, ""), ("one", "one")]
    one, other = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    same, cut, turned, foreign, nothing, short = (r[0] for r in spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(one, other)).collect())
    assert same == nothing == short == 1 and foreign == 0
    assert cut > 0.7 and foreign < turned < cut  # the moved half keeps its k-mers but not their order


def linked(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, "doc_id", "text").collect()}
    assert got == linked(texts, near_duplicates.PERCENT)
    assert near_duplicates.near_duplicates(empty, "doc_id", "text").count() == 0


def test_corpus_keeps_one_of_documents_that_are_80_percent_alike(spark, scratch):
    words = [f"w{i}" for i in range(200)]
    changed = [w if i not in (30, 70, 110, 150) else f"new{i}" for i, w in enumerate(words)]  # 176 of 216 shingles in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()] == [1]
    assert near_duplicates.bands_for(85) == 22 and near_duplicates.bands_for(80) == 33


def test_corpus_stages_handle_repeated_and_null_ids(spark, scratch):
    rng = random.Random(8)
    one, two, three = (prose(rng, 60) for _ in range(3))
    question, secret = "How many casks of red wine are kept in the old cellar below the house?", "password=b7db7aa4a5fcc78305"
    rows = [(5, one), (5, one), (5, one), (None, two), (None, f"{three} {secret}"), (None, f"{prose(rng, 60)} {question}"), (3, one), (None, one)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], TABLE)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.mask_secrets):
        docs = stage(spark, docs, scratch)
    kept = {(r.doc_id, r.text) for r in docs.collect()}
    assert docs.count() == 3 and kept == {(3, one), (None, two), (None, f"{three} <secret>")}
    parts = [p for r in corpus_pipeline.pack_sequences(spark, docs, scratch).collect() for p in r.parts]
    assert sorted((p.doc_id is None, p.doc_id or 0) for p in parts) == [(False, 3), (True, 0), (True, 0)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (50, 60), (60, 50)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


def test_repeats_equal_brute_force(docs, texts, empty):
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(t[i:i + 400] for t in raw.values() for i in range(len(t) - 399))
    for row in repeats.remove_repeats(docs, "doc_id", "text").collect():
        text, gone = raw[row.doc_id], set()
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        assert row.kept == bytes(c for i, c in enumerate(text) if i not in gone)
    assert repeats.remove_repeats(empty, "doc_id", "text").count() == 0


def test_reparameterised_questions_are_found(spark, empty):
    question = "A farmer named Alice sells 12 boxes of apples for 3 dollars each and then buys 5 kg of seed from Bob."
    other = question.replace("Alice", "Maria").replace("12", "1,450").replace("3 dollars", "9 dollars").replace("Bob", "Ivan")
    rows = [(1, f"Some text before. {question} And after."), (2, f"Before it, {other}"), (3, "An unrelated text about the weather in the hills and the river."), (4, None), (5, "short")]
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = contamination.find_questions(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", benchmark, "item_id", "text")
    assert {(r.doc_id, r.item_id, r.same_values) for r in found.collect()} == {(1, 7, True), (2, 7, False)}
    assert contamination.find_questions(empty, "doc_id", "text", benchmark, "item_id", "text").count() == 0


def leaked(spark, question: str, *texts: str) -> dict[int, bool]:
    """The positions of the texts that hold the question, and whether with its values."""
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.same_values for r in contamination.find_questions(rows, "doc_id", "text", benchmark, "item_id", "text").collect()}


def test_each_occurrence_of_a_question_is_judged_alone(spark):
    question = "A farmer named Alice sells 12 boxes of apples for 3 dollars each and then buys 5 kg of seed from Bob."
    one = question.replace("Alice", "Maria").replace("12", "14").replace("3", "9").replace("5", "6").replace("Bob", "Ivan")
    two = question.replace("Alice", "Mary Ann").replace("12", "70").replace("3", "8").replace("5", "2").replace("Bob", "Tom")
    mixed = question.replace("Alice", "Maria")
    assert leaked(spark, question, f"{question} {one}", f"{one} Some words between them. {two}", f"{two} {mixed}", two) == {0: True, 1: False, 2: False, 3: False}
    numbers = "Find the mean of 3, 5, 7, 9, 11, 13, 15, 17, 19, 21."
    assert leaked(spark, numbers, f"Some text. {numbers}", numbers.replace("3, 5", "4, 6"), "Nothing of the kind.") == {0: True, 1: False}


def test_names_that_start_a_sentence_are_slots(spark):
    question = "Maria has 12 boxes of apples. Maria sells 5 boxes to Bob. Maria then buys 3 more. How many boxes does Maria have now?"
    only_first = "Maria has 12 boxes of apples. Maria sells 5 of them. Maria then buys 3 more. How many boxes are there now?"
    for asked in (question, only_first):
        other = asked.replace("Maria", "Anna").replace("12", "30")
        assert leaked(spark, asked, f"Some text. {other}", asked, f"In The Hague, Maria And How: {asked}", "Maria has no apples.") == {0: False, 1: True, 2: True}
    assert leaked(spark, "Find the mean of the given list. Then find the mode of it.", "we find the mean of the given list. then find the mode of it.") == {0: True}


def test_short_questions_are_found(spark):
    question = "What is the capital of Australia?"
    assert leaked(spark, question, f"Some text. {question} Canberra.", question, "I asked what is the capital of Australia", "Paris is the capital of France", "Australia", "") == {0: True, 1: True, 2: True}
    assert leaked(spark, "", "", "word", " ") == {}
    table = " ".join(str(n) for n in range(100, 160))
    assert leaked(spark, "Add 3, 5, 7, 9, 11, 13, 15, 17, 19, 21, 23, 25, 27, 29, 31, 33.", table) == {}


def license_text(name: str) -> str:
    return files("cellarhouse.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")


def test_whole_licenses_and_header_notices_are_found(spark):
    apache, bsd = license_text("Apache-2.0"), license_text("BSD-3-Clause")
    whole = {"MIT": "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + license_text("MIT"), "BSD-3-Clause": "Copyright (c) 2020, Somebody\nAll rights reserved.\n\n" + fill(bsd, 70),
             "Apache-2.0": " ".join(apache.split()), **{n: license_text(n) for n in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0")}}
    cut = apache[apache.index("TERMS AND"):apache.index("APPENDIX")]
    notices = {"Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.',
               "GPL-3.0": " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.",
               "LGPL-2.1": "modify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
               "MIT": "// SPDX-License-Identifier: MIT"}
    rows = [*whole.items(), ("cut", cut), *((f"notice {n}", f"Some code\n{t}\nmore code") for n, t in notices.items())]
    got = {r.name: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "name string, text string"), "name", "text", licenses.known_licenses(spark)).collect()}
    assert {n: got[n].license for n in whole} == {n: n for n in whole} and got["cut"].license == "Apache-2.0"
    assert {n: got[f"notice {n}"].stated for n in notices} == {n: [n] for n in notices}


def test_licenses_match_in_canonical_form(spark):
    whole = "Copyright (c) 2020 Somebody\n\n" + license_text("ISC").upper().replace(",", " ,")
    rows = [(1, whole), (2, "Intro\nreleased under the M.I.T. licence\n"), (3, "Intro\n** Released under the MIT Licence **\nmore"), (4, None), (5, "")]
    got = {r.doc_id: (r.license, r.stated) for r in licenses.scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", licenses.known_licenses(spark)).collect()}
    assert got == {1: ("ISC", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, [])}


def test_languages_are_told_apart(spark, empty):
    spoken = {"en": "the wine is kept in the cellar and then bottled with care", "de": "der wein wird im keller gelagert und dann abgefüllt",
              "fr": "le vin est gardé dans la cave et puis mis en bouteille", "es": "el vino se guarda en la bodega y luego se embotella"}
    rng = random.Random(2)
    make = lambda name: " ".join(rng.sample(spoken[name].split(), 9))
    rows = [(i, make(n := list(spoken)[i % 4]), n) for i in range(400)]
    model = language.fit(spark.createDataFrame(rows[:300], "i long, text string, lang string"), "text", "lang")
    tried = spark.createDataFrame([*rows[300:], (-1, None, "und"), (-2, "12 !?", "und")], "i long, text string, lang string")
    got = language.identify(tried, "text", model).collect()
    assert all(r.lang == r.lang_pred for r in got)
    nothing = language.fit(empty, "text", "lang")
    assert {r.lang_pred for r in language.identify(tried, "text", nothing).collect()} == {"und"}
    assert (np.abs(language.codewords(12) @ language.codewords(12).T.astype(int)) < 50).sum() == 12 * 11


def test_clean_texts_in_fifty_languages_are_not_ambiguous(spark):
    rng = random.Random(9)
    letters = {f"l{n}": rng.choices(range(1, 30), k=26) for n in range(50)}  # made-up languages, each with its own frequent letters
    words = {name: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", often, k=rng.randrange(2, 9))) for _ in range(300)] for name, often in letters.items()}
    say = lambda name, count: " ".join(rng.choices(words[name], k=count))
    rows = [(i, say(name, 60), name) for i, name in enumerate(list(words) * 40)]
    model = language.fit(spark.createDataFrame(rows, "i long, text string, lang string"), "text", "lang")
    tried = [(i, say(name, 60), name) for i, name in enumerate(list(words) * 4)]
    tried += [(-i, f"{say(f'l{i}', 60)} {say(f'l{i + 20}', 60)}", None) for i in range(1, 20)]
    got = language.identify(spark.createDataFrame(tried, "i long, text string, lang string"), "text", model).collect()
    clean, mixed = [r for r in got if r.lang], [r for r in got if not r.lang]
    assert all(r.lang_pred == r.lang for r in clean)
    assert not any(r.ambiguous for r in clean) and all(r.ambiguous for r in mixed)
