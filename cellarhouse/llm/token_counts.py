"""Token counts that follow edits.

A text is cut where the tokenizer always starts a new token, at single spaces
between words, into stretches of some hundred characters. A segment tree holds
the characters and tokens of each stretch and of all ranges of stretches. An
edit re-encodes only the stretches it touches, with a little context, and
updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarhouse.llm.common import in_small_batches

STRETCH = 512  # least characters per stretch, the last one aside
CONTEXT = 2  # characters on either side of an edit that may move a cut
# How the byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from its file of ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class CountTree:
    """Sums of characters and tokens over a text's stretches, as two heaps whose
    second half holds the stretches."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, tokenizer: tiktoken.Encoding) -> CountTree:
        stretches, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + STRETCH)
            end = cut.start() if cut else len(text)
            stretches.append((end - at, len(tokenizer.encode_ordinary(text[at:end]))))
            at = end
        leaves = 1 << max(0, len(stretches) - 1).bit_length()
        stretches += [(0, 0)] * (leaves - len(stretches))
        tree = cls(*([0] * leaves + [s[i] for s in stretches] for i in (0, 1)))
        for node in range(leaves - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The stretch that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if at >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        self.chars[node], self.tokens[node] = chars, tokens
        while node > 1:
            node //= 2
            self._add_up(node)

    def edit(self, text: str, start: int, removed: int, inserted: str, tokenizer: tiktoken.Encoding) -> tuple[str, int]:
        """Replace ``removed`` characters at ``start``; return the new text and
        how many of its characters were encoded."""
        start = min(max(start, 0), len(text))
        removed = min(max(removed, 0), len(text) - start)
        first, region = self._find(max(0, min(start - CONTEXT, len(text) - 1)))
        last, last_start = self._find(max(0, min(start + removed + CONTEXT, len(text) - 1)))
        stop = last_start + self.chars[last] + len(inserted) - removed
        text = text[:start] + inserted + text[start + removed:]
        for node in range(first + 1, last + 1):
            self._set(node, 0, 0)
        self._set(first, stop - region, len(tokenizer.encode_ordinary(text[region:stop])))
        return text, stop - region


def count_tokens(docs: DataFrame, text: str, tokenizer: str) -> DataFrame:
    """Add each text's tree, ``tree`` with ``chars`` and ``tokens``; element 1 of
    each (counting from 0) is the total. A null text is empty."""
    @F.pandas_udf("chars array<int>, tokens array<int>")
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [CountTree.of(t or "", load_tokenizer(tokenizer)) for t in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return in_small_batches(docs).withColumn("tree", build(F.col(text)))


def apply_edits(counted: DataFrame, key: str, text: str, edits: str, tokenizer: str) -> DataFrame:
    """Apply each row's ``edits`` in turn to its ``text`` and ``tree``; return
    ``key, text, tree`` and ``encoded``, the characters encoded on the way.

    ``edits`` holds structs of ``start, removed, inserted``; each start counts in
    the text as the edits before have left it, and is moved into the text if it
    lies outside. Null edits change nothing.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for row_key, row_text, sums, changes in batch.itertuples(index=False):
                tree, row_text, encoded = CountTree(list(sums["chars"]), list(sums["tokens"])), row_text or "", 0
                for change in changes if changes is not None else []:
                    row_text, more = tree.edit(row_text, change["start"], change["removed"], change["inserted"] or "", encoding)
                    encoded += more
                rows.append((row_key, row_text, {"chars": tree.chars, "tokens": tree.tokens}, encoded))
            yield pd.DataFrame(rows, columns=["key", "text", "tree", "encoded"])

    kind = counted.schema[key].dataType.simpleString()
    rows = counted.select(F.col(key).alias("_key"), F.col(text).alias("_text"), "tree", F.col(edits).alias("_edits"))
    return (in_small_batches(rows).mapInPandas(run, f"key {kind}, text string, tree struct<chars: array<int>, tokens: array<int>>, encoded long")
            .withColumnsRenamed({"key": key, "text": text}))
