"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit a classifier over character
n-grams says on which side a text lies; a text gets the language whose
codeword fits these answers with the least loss, bits weighted by how well
they separate. A text whose two best codewords fit about equally is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm.common import documents, in_small_batches

UNKNOWN = "und"
# Texts the classifiers are fitted on, about: drawn by a hash over all labelled rows.
TRAINING_ROWS = 20_000
GRAM_BITS = 16  # n-grams are hashed to this many bits
CLOSE_CALL = 0.6  # a text is ambiguous if its best language has less than this share of the belief in the best two
_BLOCK = 1 << 20  # bytes scored at a time


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, each -1 or 1
    weights: np.ndarray  # n-grams x bits: log odds of the bit's two sides
    trust: np.ndarray  # per bit


def _plain(text: str) -> bytes:
    """Lower case, with a space for every other ASCII character than a letter."""
    return text.lower().encode("utf-8", "replace").translate(_LETTERS)


_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _grams(letters: bytes) -> np.ndarray:
    """Hashes of all byte trigrams."""
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    joined = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    return joined * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 per language: every way to split up to five
    languages in two, and for more a fixed random code that is long enough to
    keep any two words far apart."""
    if languages <= 5:
        sides = [[-1 if bits >> i & 1 else 1 for bits in range(1, 1 << (languages - 1))] for i in range(languages)]
        return np.array(sides, np.int8).reshape(languages, -1)
    length = 15 * int(np.ceil(np.log2(languages)))
    drawn = np.random.default_rng(languages).permuted(np.tile(np.arange(languages) % 2, (length, 1)), axis=1)
    return (2 * drawn.T - 1).astype(np.int8)


def fit(labelled: DataFrame, text: str, language: str, rows: int = TRAINING_ROWS) -> Model:
    """Fit the bit classifiers on about ``rows`` rows with text and language.

    The executors count n-grams; the driver gets one count per language and
    hashed n-gram, however many rows there are.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    share = min(1.0, rows / max(1, usable.select("language").count()))
    sample = usable.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for row_text, row_language in zip(batch["text"], batch["language"], strict=True):
                grams = _grams(b" " + _plain(row_text) + b" ")
                own = counts.setdefault(row_language, np.zeros(1 << GRAM_BITS, np.int64))
                own += np.bincount(grams, minlength=1 << GRAM_BITS)
        for row_language, own in counts.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"language": row_language, "gram": seen, "n": own[seen]})

    counted = (in_small_batches(sample).mapInPandas(count, "language string, gram int, n long")
               .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique())
    if not languages:
        return Model([], np.zeros((0, 0), np.int8), np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros(0))
    table = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    np.add.at(table, (np.searchsorted(languages, counted["language"]), counted["gram"].to_numpy(int)), counted["n"])
    shares = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.stack([shares[code == side].mean(axis=0) for side in (1, -1)]) for code in codes.T]
    weights = [np.log(one / other) for one, other in sides]
    trust = np.array([((one - other) * w).sum() / 2 for (one, other), w in zip(sides, weights, strict=True)])
    return Model(languages, codes, np.array(weights, np.float32).reshape(-1, 1 << GRAM_BITS).T.copy(),
                 trust / trust.sum() if len(trust) else trust)


def _answers(model: Model, letters: bytes) -> np.ndarray:
    """Each bit's mean log odds over all n-grams of a text, in blocks."""
    total = np.zeros(model.weights.shape[1])
    for at in range(0, len(letters) - 2, _BLOCK):
        total += model.weights[_grams(letters[at:at + _BLOCK + 2])].sum(axis=0, dtype=np.float64)
    return total / (len(letters) - 2)


def decode(model: Model, answers: np.ndarray) -> tuple[str, float, bool]:
    """The language whose codeword loses least, its share of belief, and whether
    another one fits about as well, however many languages there are."""
    loss = np.logaddexp(0, -2 * model.codes * answers) @ model.trust
    belief = np.exp(-4 * (loss - loss.min()))
    second, best = np.argsort(belief, kind="stable")[-2:]
    return model.languages[best], float(belief[best] / belief.sum()), bool(belief[best] < CLOSE_CALL * (belief[best] + belief[second]))


def identify(docs: DataFrame, text: str, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model saw no language; with one language, all others get it.
    Existing columns of these names are replaced.
    """
    def predict(row_text: str | None) -> tuple[str, float, bool]:
        if not row_text or not model.languages or not any(map(str.isalpha, row_text)):
            return UNKNOWN, 0.0, True
        if len(model.languages) == 1:
            return model.languages[0], 1.0, False
        return decode(model, _answers(model, b" " + _plain(row_text) + b" "))

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    found = in_small_batches(docs).withColumn("_found", scored(F.col(text)))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("lang_pred", "score", "ambiguous")}).drop("_found")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them: those
    whose id has a CRC-32 that leaves a remainder other than 1 when divided by 3."""
    docs = documents(spark, source_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = fit(docs.filter(~F.col("held_out")), "text", "lang")
    return identify(docs.select("doc_id", "held_out", "text"), "text", model).drop("text")
