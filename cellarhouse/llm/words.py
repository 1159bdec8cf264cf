"""Fast whole-text encoding with a word-level BPE tokenizer file.

The library encodes about one megabyte a second; merging the same vocabulary
with ``tiktoken`` is several times as fast and gives the same ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

_WORD_END = "</w>"  # how the vocabulary marks a token that ends a word; here a space does
# Plain prose: letters, single commas and full stops, spaces and line ends.
_NOT_PLAIN = re.compile("[^A-Za-zÀ-ÖØ-öø-ÿ \n,.]|[,.][,.]")
# What the tokenizer splits off besides runs of letters.
_OTHER_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
# Texts with these go through the library as they are: control characters that
# only Python takes for white space, a letter whose lower case depends on its
# neighbours, and the start of special tokens.
_LIBRARY_ONLY = re.compile("[\x1c-\x1fΣ]|<\\|")


def _merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary as bytes. It writes a printable byte as its character and
    the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    return {bytes(byte_of[c] for c in token.removesuffix(_WORD_END)) + b" " * token.endswith(_WORD_END): number
            for token, number in vocabulary.items()}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from text to token ids (little-endian unsigned 32-bit), equal
    to ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``."""
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        declared = json.load(file)
    special = {t["content"] for t in declared["added_tokens"]}
    ranks = _merge_ranks({t: n for t, n in declared["model"]["vocab"].items() if t not in special | {_WORD_END}})
    merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        if not _NOT_PLAIN.search(text):
            words = text.lower().replace("\n", " ").replace(",", " , ").replace(".", " . ")
        elif _LIBRARY_ONLY.search(text):
            return array("I", library.encode(text, add_special_tokens=False).ids).tobytes()
        else:
            words = unicodedata.normalize("NFC", text).lower()
            words = " ".join(_OTHER_WORDS.sub(r" \g<0> ", words).split())
        return array("I", merges.encode_ordinary(words + " ")).tobytes()

    return encode
