"""Periodic runs: stretches of a text in which a group of words repeats at once.

A run is a stretch of words with a smallest period, at least two periods long,
that no neighbouring word extends. They are found with a dictionary of basic
factors: for every power of two, each place is named by the words of that length
that start there. Occurrences of one factor within twice its length lie in few
arithmetic progressions, and only the distances between ends of progressions can
be new periods. Each proposed period is extended both ways by comparing names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarhouse.llm.common import in_small_batches

LEAST_WORDS = 12  # shorter stretches are ordinary prose


def _named(keys: np.ndarray, at: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Name all places by the first place with the same factor. ``keys`` tells the
    factors at the places ``at``; all other places have a factor of their own. Also
    returned are the places whose factor occurs again, by factor and then in order."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(first, append=len(keys))
    names = np.arange(count + 1, dtype=np.int32)  # the place behind the last word is one of its own
    names[at] = np.repeat(at[first], sizes)
    return names, at[np.repeat(sizes > 1, sizes)]


def _proposed(at: np.ndarray, names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with one factor, ``length`` to twice ``length`` apart: from
    each place to the first place of every later progression."""
    far = np.iinfo(np.int64).max
    gaps = np.full(len(at), far)
    gaps[:-1] = np.where(names[at[1:]] == names[at[:-1]], np.abs(np.diff(at)), far)
    last_links = np.flatnonzero(np.diff(gaps, append=-1))  # of each progression
    behind = last_links[np.searchsorted(last_links, np.arange(len(at)))] + 2
    behind = np.where(2 * gaps <= length, behind, np.arange(len(at)) + 1)
    one, other, found = np.arange(len(at)), behind, []
    while len(one):
        inside = other < len(at)
        one, other = one[inside], other[inside]
        apart = np.abs(at[other] - at[one])
        near = (names[at[one]] == names[at[other]]) & (apart < 2 * length)
        one, other, apart = one[near], other[near], apart[near]
        new = apart >= length
        found.append((np.minimum(at[one], at[other])[new], apart[new]))
        other = behind[other]
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (at[:0], at[:0])


def periodic_runs(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` words,
    by start and then period. ``words`` are numbers from 0, equal for equal words."""
    count, length, levels, proposals = len(words), 1, [], []
    keys, at = words.astype(np.int64), np.arange(count)
    while len(at):
        names, again = _named(keys, at, count)
        levels.append(names)
        for places in (again, again[::-1]):
            proposals.append(_proposed(places, names, length))
        repeats = np.zeros(count, bool)
        repeats[again] = True
        at = np.flatnonzero(repeats[:-length] & repeats[length:])
        keys = names[at].astype(np.int64) * count + names[at + length]
        length *= 2
    if not proposals:
        return (np.zeros(0, np.int64),) * 3
    low, period = (np.concatenate(c).astype(np.int64) for c in zip(*proposals, strict=True))
    # Places next to each other with one period lie in one run.
    pairs = np.unique(period * count + low)
    period, low = np.divmod(pairs[np.diff(pairs, prepend=-2) != 1], count)
    start, end = low.copy(), low + period
    for level in reversed(range(len(levels))):
        names, length = levels[level], 1 << level
        end += length * (names[end - period] == names[end])
        back = np.maximum(start - length, 0)
        start -= length * ((start >= length) & (names[back] == names[back + period]))
    size = end - start
    long = size >= np.maximum(least, 2 * period)
    start, size, period = start[long], size[long], period[long]
    order = np.lexsort((period, size, start))  # multiples of a period cover the same stretch
    start, size, period = start[order], size[order], period[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(size, prepend=-1) != 0)
    start, size, period = start[new], size[new], period[new]
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """All words of several texts as numbers that no two texts share, so that no
    run crosses from one text into the next."""
    parts, used = [], 0
    for words in texts:
        numbers = {word: n for n, word in enumerate(dict.fromkeys(words), used)}
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        used += len(numbers)
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def collapse_runs(docs: DataFrame, key: str, text: str, least: int = LEAST_WORDS) -> DataFrame:
    """``key``, ``runs`` (start, length and period in words, by start and then period)
    and ``collapsed``: the words outside of runs and each run's first period, joined
    by single spaces.

    Words are split at ASCII white space. A null text is empty: no runs and an empty
    result. Every row is handled alone, so keys may be null or repeated; other columns
    are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    fields = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace").split() for t in batch.column("text").to_pylist()]
            ends = np.cumsum([len(words) for words in texts], dtype=np.int64)
            start, length, period = periodic_runs(_numbered(texts), least)
            change = np.zeros((ends[-1] if len(ends) else 0) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            keep = np.cumsum(change) == 0
            begins = ends - [len(words) for words in texts]
            kept = [b" ".join(words if keep[a:b].all() else compress(words, keep[a:b])).decode()
                    for words, a, b in zip(texts, begins, ends, strict=True)]
            text_of = np.searchsorted(ends, start, side="right")
            offsets = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
            values = pa.StructArray.from_arrays([start - begins[text_of], length, period], fields=fields)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(offsets, values), pa.array(kept, pa.string())],
                                             names=["key", "runs", "collapsed"])

    return (in_small_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
            .mapInArrow(run, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("key", key))
