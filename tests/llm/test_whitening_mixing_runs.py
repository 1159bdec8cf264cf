"""Whitening, source mixing and periodic runs against plain versions of themselves.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cellarhouse.llm import mixing, periodic, whitening

VECTORS = "vec_id long, vector array<float>, whitened string, width int"


def vector_rows(vectors):
    """Rows with extra columns named like those that the operator uses itself."""
    return [(i, v, "x", 1) for i, v in enumerate(vectors)]


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))).astype("float32").tolist()
    odd = [None, [], [1.0, 2.0], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame([*vector_rows(vectors), *vector_rows(vectors[:3]), (None, vectors[0], None, None), *vector_rows(odd)], VECTORS).repartition(7)
    model = whitening.fit(table, "vector", components=4)
    got = whitening.whiten(table, "vec_id", "vector", model).collect()

    used = vectors + vectors[:3] + vectors[:1]
    x = np.floor(np.array(used) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert model.rows == n == len(got) and model.sums.tolist() == sums.tolist()
    assert sorted(r.deviation for r in got) == sorted(Decimal(int(d)) for d in ((n * x - sums) ** 2).sum(axis=1))
    covariance = np.cov(x.T.astype(float), bias=True)
    assert np.allclose(model.explained, np.linalg.eigvalsh(covariance)[::-1][:4] / np.trace(covariance), rtol=1e-9)
    assert np.abs(np.cov(np.array([r.whitened for r in got]).T, bias=True) - np.eye(4)).max() < 1e-9 > model.identity_error


def test_common_bits_equal_integer_products():
    rng = random.Random(1)
    for top in (1, 900, 1 << 40, 1 << 61):
        numbers = np.array([[rng.randrange(top) for _ in range(5)] for _ in range(70)]) - top // 3
        exact = numbers.astype(object)
        exact = np.column_stack([exact, np.ones(70, object)])
        assert (whitening._products(numbers) == exact.T @ exact).all()


def test_whitening_of_extreme_equal_and_missing_vectors(spark):
    huge = spark.createDataFrame(vector_rows([[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]]), VECTORS)
    model = whitening.fit(huge, "vector")
    assert len(whitening.whiten(huge, "vec_id", "vector", model).collect()) == 3
    equal = spark.createDataFrame(vector_rows([[1.0, 2.0]] * 3), VECTORS)
    rows = whitening.whiten(equal, "vec_id", "vector", whitening.fit(equal, "vector")).collect()
    assert [(r.whitened, r.deviation) for r in rows] == [([], 0)] * 3
    for nothing in (equal.filter("vec_id < 0"), equal.withColumn("vector", F.lit(None).cast("array<float>"))):
        assert whitening.whiten(nothing, "vec_id", "vector", whitening.fit(nothing, "vector")).count() == 0


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in sizes if target[s] < 2 * sizes[s]]
        each = left / sum(weight[s] for s in free)
        for s in free:
            target[s] = min(target[s] + each * weight[s], 2.0 * sizes[s])
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, f"s{rng.randrange(7)}" if i % 9 else None, " ".join(str(rng.random()) for _ in range(rng.choice([0, 1, 5, 40, 300])))) for i in range(900)]
    rows += [(9000, "one long text", "w " * 5000), (9001, "Ünknown", "a\u00a0b \t c\n"), (9002, "", " "), (9003, "s1", None), (None, "s2", "no id"), (None, "s2", "no id")]
    docs = spark.createDataFrame([(*r, 3, "x") for r in rows], "doc_id long, source string, text string, size int, copies string")
    planned = mixing.plan_mix(docs, "doc_id", "text", "source").na.fill(-1, "doc_id").toPandas()
    words = {i: len((t or "").encode().split()) for i, _, t in rows}  # bytes split at ASCII white space only
    assert len(planned) == len(rows) and dict(zip(planned["doc_id"], planned["size"])) == {-1 if i is None else i: n for i, n in words.items()}
    sizes: dict[str | None, int] = {}
    for i, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + words[i]
    expected = shared_out(sizes)
    planned["taken"] = planned["copies"] * planned["size"] + planned["part"]
    assert (planned["taken"] <= 2 * planned["size"]).all()
    for source, group in planned.groupby("source", dropna=False):
        target = expected[source if isinstance(source, str) else None]
        assert np.allclose(group["target"], target) and abs(group["taken"].sum() - target) <= 0.02 * target + 2

    mixed = mixing.mix_sources(docs, "doc_id", "text", "source")
    assert mixed.columns == [*docs.columns, "copy"]
    emitted = mixed.na.fill(-1, "doc_id").groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in emitted} == planned[planned["taken"] > 0].groupby("doc_id")["taken"].sum().to_dict()
    again = mixing.mix_sources(docs.repartition(5), "doc_id", "text", "source")
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0


def test_short_documents_are_taken_whole_or_not(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.lit("five words in each text").alias("text"))
    planned = mixing.plan_mix(docs, "doc_id", "text", "source").toPandas()
    assert set(planned["part"]) == {0, 5}
    taken = planned.groupby("source")[["copies", "part"]].sum()
    assert np.allclose(5 * taken["copies"] + taken["part"], planned.groupby("source")["target"].first(), rtol=0.02)


def test_empty_mix(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "s", " ")], "doc_id long, source string, text string")
    assert [(r.size, r.target, r.copies, r.part) for r in mixing.plan_mix(docs, "doc_id", "text", "source").collect()] == [(0, 0, 0, 0)] * 2
    assert mixing.mix_sources(docs, "doc_id", "text", "source").count() == 0
    assert mixing.plan_mix(docs.filter("doc_id < 0"), "doc_id", "text", "source").count() == 0


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period - start), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    tried = [list(x) for n in range(10) for x in product((0, 1), repeat=n)]
    rng = random.Random(3)
    for _ in range(1500):
        words: list[int] = []
        while len(words) < rng.randrange(1, 120):
            group = [rng.randrange(rng.choice((2, 4))) for _ in range(rng.randrange(1, 11))] * rng.randrange(1, 6)
            words += group + group[:rng.randrange(len(group))] + words[-rng.randrange(1, 40):]
        tried.append(words)
    for words in tried:
        for least in (2, 12):
            assert list(zip(*(c.tolist() for c in periodic.periodic_runs(np.array(words, np.int64), least)))) == plain_runs(words, least)


def test_texts_keep_the_first_period_of_each_run(spark):
    chorus = "la la hey jude now"
    rows = [(1, f"before {chorus} " * 4 + "after"), (2, "x " * 20), (2, "x " * 20), (None, "no\nrun  here"), (4, None), (5, ""), (6, "x " * 11), (7, f" {chorus} " * 3)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, [tuple(s) for s in r.runs], r.collapsed) for r in periodic.collapse_runs(docs, "doc_id", "text").collect()))
    assert got == [(0, [], "no run here"), (1, [(0, 24, 6)], f"before {chorus} after"), (2, [(0, 20, 1)], "x"), (2, [(0, 20, 1)], "x"),
                   (4, [], ""), (5, [], ""), (6, [], " ".join("x" * 11)), (7, [(0, 15, 5)], f" {chorus}")]
    assert periodic.collapse_runs(docs.filter("doc_id < 0"), "doc_id", "text").count() == 0
