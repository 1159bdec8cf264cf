"""Packing documents into fixed-length token windows.

Documents are tokenised and cut into full windows plus a remainder. The
remainders are packed best-fit decreasing: longest first, each into the open
window that it fills most tightly, found in a segment tree over remaining
capacity.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm.common import documents, in_small_batches, saved
from cellarhouse.llm.words import encoder

WINDOW = 4096
END_ID = 2
# Pieces packed together: enough that the last half-empty windows don't count,
# few enough for one task's memory.
PIECES_PER_GROUP = 50_000
# The same where a group also holds its token ids: text bytes.
BYTES_PER_GROUP = 4 * 1024 * 1024


def cut_documents(docs: DataFrame, key: str, text: str, tokenizer: str,
                  window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document and its end mark, cut into pieces of at most
    one window: ``key, start, length, doc_tokens, ids`` (ids as little-endian
    unsigned 32-bit numbers). A null text is empty: one piece with the end mark.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for row_key, row_text in zip(batch["key"], batch["text"], strict=True):
                ids = encode(row_text or "") + end
                rows += [(row_key, at // 4, len(piece := ids[at:at + 4 * window]) // 4, len(ids) // 4, piece)
                         for at in range(0, len(ids), 4 * window)]
            yield pd.DataFrame(rows, columns=["key", "start", "length", "doc_tokens", "ids"])

    key_type = docs.schema[key].dataType.simpleString()
    return (in_small_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
            .mapInPandas(cut, f"key {key_type}, start long, length long, doc_tokens long, ids binary")
            .withColumnRenamed("key", key))


class OpenWindows:
    """Windows with room left, in a segment tree over the remaining capacity."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)  # open windows below each node
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, room: int, name: int) -> None:
        self.windows[room].append(name)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, name) of a window with the least room that
        holds ``length``, or None."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: go up until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        name = self.windows[room].pop()
        self._count(room, -1)
        return room, name


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset of each piece, for lengths in descending order."""
    tree, names, offsets, used = OpenWindows(window), [], [], 0
    for length in lengths:
        room, name = tree.take_tightest(length) or (window, used)
        used += name == used
        names.append(name)
        offsets.append(window - room)
        if room > length:
            tree.put(room - length, name)
    return names, offsets


def pack(pieces: DataFrame, key: str, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a saved table of pieces with
    columns ``key, start, length``.

    Pieces are dealt to groups by a hash of all their columns, so a long document
    and documents without a key spread over groups; each group is packed on its own, and its number is the
    high half of its sequence ids. Repeated rows are packed as often as they
    occur.
    """
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", key, "start"], ascending=[False, True, True], ignore_index=True)
        names, offsets = best_fit(group["length"].tolist(), window)
        group["sequence_id"] = group.pop("_group").astype("int64") * (1 << 32) + np.array(names, "int64")
        group["offset"] = np.array(offsets, "int64")
        return group

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.groupBy("_group").applyInPandas(fill, schema)


def sequences(docs: DataFrame, key: str, text: str, tokenizer: str,
              window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """All documents as filled windows: ``sequence_id``, ``ids`` (little-endian
    unsigned 32-bit, not padded) and ``parts``, the documents in them with offset
    and length. A null text is empty.

    Pieces are dealt to groups as in ``pack``, small enough that a group's ids fit
    in one task. So they are shuffled once, and packed and joined in one step.
    """
    groups = -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BYTES_PER_GROUP) or 1

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", key, "start"], ascending=[False, True, True], ignore_index=True)
        names, offsets = best_fit(group["length"].tolist(), window)
        windows: list[tuple[list, list]] = [([], []) for _ in range(max(names) + 1)]
        for name, offset, length, row_key, start, ids in zip(names, offsets, *(group[c] for c in ("length", key, "start", "ids")), strict=True):
            windows[name][0].append(ids)
            windows[name][1].append({"offset": offset, "length": length, key: row_key, "start": start})
        first = int(group["_group"][0]) << 32
        return pd.DataFrame({"sequence_id": np.arange(len(windows)) + first, "ids": [b"".join(ids) for ids, _ in windows],
                             "parts": [parts for _, parts in windows]})

    pieces = cut_documents(docs, key, text, tokenizer, window, end_id).drop("doc_tokens")
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    part = f"offset: long, length: long, `{key}`: {docs.schema[key].dataType.simpleString()}, start: long"
    return dealt.groupBy("_group").applyInPandas(fill, f"sequence_id long, ids binary, parts array<struct<{part}>>")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into windows of 4096 tokens, one row per piece,
    with a checksum of its ids. ``tokenizer`` defaults to the word tokenizer in
    the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(documents(spark, source_dir), "doc_id", "text", tokenizer)
    digests = saved(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return pack(digests, "doc_id")
