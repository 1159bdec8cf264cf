"""Removing long byte strings that occur more than once in a corpus.

A suffix array of a corpus takes many times its size on disk. This counts hashed
stretches of text instead, from few to more: each window of ``LENGTH`` bytes is
represented by its least-hashed short string, so equal windows have the same
representative at the same distance.

A representative stands for a range of windows. All windows in the range share
a core; if no other representative has that core, none of them repeats. If one
has the whole stretch they cover, all of them do. Otherwise the range is split
and its parts are settled in the same way, down to single windows. Each round
counts hashes of distance and common string, spread over all tasks, however often
a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm.common import dealt_by, documents, in_small_batches, saved
from cellarhouse.llm.rolling import mix, prefix, slices

LENGTH = 400
# Bytes of the strings among which a window's representative is chosen: long
# enough that few repeat without being part of a longer repeat.
SHORT = 100
WIDTHS = (30, 6, 1)  # windows per range after each split
_SLICE = 1 << 16  # ranges that are hashed and handed on at a time
_RANGES = "key {key}, at long, low long, high long, core long, whole long"


def representatives(sums: np.ndarray, length: int, short: int) -> np.ndarray:
    """Starts of the strings that represent at least one window: in each window
    the first of those with the least hash."""
    starts = np.arange(len(sums) - short)
    hashes = slices(sums, starts, starts + short) >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
    span = length - short + 1
    padded = np.full(-(-len(starts) // span) * span, np.iinfo(np.uint64).max)
    padded[:len(starts)] = hashes
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(sums) - length
    least = np.minimum(back[:windows], ahead[span - 1:span - 1 + windows])
    return np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _ranges(sums: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Columns for the windows that start ``low`` to ``high`` bytes before ``at``, with the
    hashes of their core and of the whole stretch, and whether it lies in the text.
    Each hash also depends on the distance, so that equal hashes mean equal
    strings at equal distances."""
    end = len(sums) - 1
    inside = (at >= low) & (at - high + length <= end)  # at least one of the windows exists
    at, low, high = at[inside], low[inside], high[inside]
    core = mix(slices(sums, at - low, at - high + length) + (2 * low).astype(np.uint64))
    fits = (at >= high) & (at - low + length <= end)
    whole = mix(slices(sums, np.maximum(at - high, 0), np.minimum(at - low + length, end)) + (2 * low + 1).astype(np.uint64))
    return at, low, high, core.view(np.int64), whole.view(np.int64), fits


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _hashed(batch: pa.RecordBatch, ranges: Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]], length: int) -> Iterator[pa.RecordBatch]:
    """The table of hashed ranges, for texts of a batch (by row) and the ranges in
    them. It is handed on in tables of bounded size, however many ranges a text has."""
    rows, waiting, size, summed = [], [], 0, -1

    def table() -> pa.RecordBatch:
        keys = batch.column("key").take(pa.array(np.repeat(rows, [len(w[0]) for w in waiting])))
        at, low, high, core, whole, fits = (np.concatenate(c) for c in zip(*waiting, strict=True))
        return pa.RecordBatch.from_arrays([keys, *map(pa.array, (at, low, high, core)), pa.array(whole, mask=~fits)],
                                          names=["key", "at", "low", "high", "core", "whole"])

    for row, at, low, high in ranges:
        if row != summed:
            sums, summed = prefix(_bytes(batch.column("text")[row].as_py())), row
        for first in range(0, len(at), _SLICE):
            part = slice(first, first + _SLICE)
            waiting.append(_ranges(sums, at[part], low[part], high[part], length))
            rows.append(row)
            size += len(waiting[-1][0])
            if size >= _SLICE:
                yield table()
                rows, waiting, size = [], [], 0
    if waiting:
        yield table()


def _first_ranges(docs: DataFrame, length: int, short: int) -> DataFrame:
    def found(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for row, text in enumerate(batch.column("text")):
            raw = _bytes(text.as_py())
            if len(raw) >= length:
                at = representatives(prefix(raw), length, short)
                yield row, at, np.zeros_like(at), np.full_like(at, length - short)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _hashed(batch, found(batch), length)

    return in_small_batches(docs).mapInArrow(run, _RANGES.format(key=docs.schema["key"].dataType.simpleString()))


def _split_ranges(docs: DataFrame, unsettled: DataFrame, width: int, length: int) -> DataFrame:
    """The unsettled ranges cut into ranges of ``width`` windows."""
    def parts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for row in range(batch.num_rows):
            at, low, high = (batch.column(c)[row].values.to_numpy() for c in ("at", "low", "high"))
            for first in range(0, len(at), _SLICE // 16):
                a, lo, hi = (c[first:first + _SLICE // 16] for c in (at, low, high))
                count = (hi - lo) // width + 1
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                part_low = np.repeat(lo, count) + nth * width
                yield row, np.repeat(a, count), part_low, np.minimum(part_low + width - 1, np.repeat(hi, count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _hashed(batch, parts(batch), length)

    together = unsettled.groupBy("key").agg(F.collect_list(F.struct("at", "low", "high")).alias("ranges"))
    by_text = saved(together.select("key", "ranges.at", "ranges.low", "ranges.high"), "unsettled")
    return (in_small_batches(docs).join(by_text.hint("shuffle_hash"), "key")
            .mapInArrow(run, _RANGES.format(key=docs.schema["key"].dataType.simpleString())))


def _often(ranges: DataFrame, name: str) -> DataFrame:
    """The hashes in a column that occur more than once, with their number. They
    grow with the corpus, so they are joined by a shuffle and never broadcast."""
    return (ranges.groupBy(name).agg(F.count("*").alias(f"n_{name}"))
            .filter(F.col(name).isNotNull() & (F.col(f"n_{name}") > 1)).hint("merge"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, short: int = SHORT) -> DataFrame:
    """For ``docs`` with columns ``key`` and ``text``: ``key`` and ``spans`` (start and end in UTF-8 bytes, in any order; they may overlap)
    for texts with a ``length``-byte string that also starts anywhere else, in
    the same text or another. ``key`` must be unique; null texts are empty. The
    rows are joined by key in every round, so they are best dealt by it."""
    ranges = saved(_first_ranges(docs, length, short), "ranges")
    spans = []
    for width in (*WIDTHS, 0):
        # Equal stretches have equal cores, so the stretches are only counted where the core is repeated.
        single = F.when(F.col("high") == F.col("low"), F.col("core")).otherwise(F.col("whole"))
        alive = saved(ranges.join(_often(ranges, "core"), "core").withColumn("whole", single), "alive")
        marked = saved(alive.join(_often(alive, "whole"), "whole", "left"), "marked")
        spans.append(marked.filter("n_whole > 1").select("key", (F.col("at") - F.col("high")).alias("start"),
                                                         (F.col("at") - F.col("low") + length).alias("end")))
        if width:
            # Of each settled stretch one goes on if others share its core: parts of them may repeat it.
            place = F.struct("key", "at", "low", "high")
            settled = (marked.filter("n_core > n_whole").groupBy("whole").agg(F.min(place).alias("place")).select("place.*"))
            unsettled = marked.filter("n_whole is null").select("key", "at", "low", "high").union(settled)
            ranges = saved(_split_ranges(docs, unsettled, width, length), "ranges")
    found = spans[0]
    for more in spans[1:]:
        found = found.union(more)
    return found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those that overlap or touch made one."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])[:len(start)]
    return start[new], reach[np.append(new[1:], True)[:len(start)]]


def remove_repeats(docs: DataFrame, key: str, text: str, length: int = LENGTH) -> DataFrame:
    """``key``, ``removed`` (its repeated spans) and ``kept``, the bytes of every
    text outside of repeated strings. All copies of a repeated string go."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw, at, left = _bytes(text.as_py()).tobytes(), 0, []
                start, end = merged(*(found.values.field(c).to_numpy() for c in ("start", "end"))) if found.is_valid else (np.zeros(0, np.int64),) * 2
                for a, b in zip(start.tolist(), end.tolist(), strict=True):
                    left.append(raw[at:a])
                    at = b
                kept.append(b"".join([*left, raw[at:]]))
                spans.append((start, end))
            ends = np.cumsum([0, *(len(start) for start, _ in spans)]).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*spans, strict=True)], names=["start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(ends, values), pa.array(kept, pa.binary())],
                                             names=["key", "removed", "kept"])

    rows = dealt_by(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "texts")
    spans = saved(repeated_spans(rows, length), "spans")
    return (in_small_batches(rows).join(spans.hint("shuffle_hash"), "key", "left")
            .mapInArrow(run, f"key {kind}, removed array<struct<start: long, end: long>>, kept binary")
            .withColumnRenamed("key", key))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur
    more than once among all documents."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(documents(spark, source_dir), "doc_id", "text").select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
