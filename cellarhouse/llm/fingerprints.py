"""Document fingerprints that follow edit distance: Order MinHash.

A text's k-mers (runs of words) are numbered by occurrence, so that repeats
count. They are dealt to bins by hash; each bin selects its least few, puts
them back in text order and hashes the tuple. Two texts agree in a bin if they
share these k-mers and have them in the same order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER = 2  # words
PICKED = 2  # k-mers per bin
BIN_BITS = 6
VALUE_BITS = 14  # of a bin's hash in the fingerprint
_PLACE_BITS = 31  # low bits of a number that hold a position in the text: as many as an array has places


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _at(place: Column, value: Column) -> Column:
    """A hash with a position in its low bits; sorts by the hash."""
    return F.shiftleft(F.shiftright(value, _PLACE_BITS), _PLACE_BITS).bitwiseOR(place.cast("long"))


def _place(number: Column) -> Column:
    return number.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))


def _runs(numbers: Column, bits: int, use: Callable[[Column], Column]) -> Column:
    """``use`` of each run of sorted ``numbers`` that agree but for the low ``bits``."""
    last = F.size(numbers) - 1
    head = lambda i: F.shiftright(F.get(numbers, i), bits)
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (head(i) != head(i - 1)))
    return _once(starts, lambda s: F.transform(
        s, lambda start, i: use(F.slice(numbers, start + 1, F.coalesce(F.get(s, i + 1), last + 1) - start))))


def fingerprint(text: Column) -> Column:
    """The fingerprint as an array of numbers, one per bin that has a k-mer: the
    bin's number followed by its hash.

    Equal texts have equal fingerprints. A text shorter than a k-mer counts as
    one; null counts as empty.
    """
    words = F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")
    kmers = _once(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - KMER + 1, F.lit(1))), lambda i: _at(i, F.xxhash64(F.slice(w, i, KMER)))))
    numbered = lambda run: F.transform(run, lambda kmer, n: _at(_place(kmer), F.xxhash64(F.shiftright(kmer, _PLACE_BITS), n)))
    occurrences = _once(F.sort_array(kmers), lambda k: F.flatten(_runs(k, _PLACE_BITS, numbered)))

    def pick(same_bin: Column) -> Column:
        in_order = F.array_sort(F.transform(F.slice(same_bin, 1, PICKED), lambda k: F.struct(_place(k).alias("place"), F.shiftright(k, _PLACE_BITS).alias("kmer"))))
        value = F.xxhash64(F.transform(in_order, lambda k: k["kmer"])).bitwiseAND(F.lit((1 << VALUE_BITS) - 1))
        bin_number = F.shiftrightunsigned(same_bin[0], 64 - BIN_BITS)
        return F.shiftleft(bin_number, VALUE_BITS).bitwiseOR(value).cast("int")

    return _once(F.sort_array(occurrences), lambda k: _runs(k, 64 - BIN_BITS, pick))


def likeness(one: Column, other: Column) -> Column:
    """The share of bins in which two fingerprints agree, of those that either has."""
    bins = lambda print_: F.transform(print_, lambda v: F.shiftright(v, VALUE_BITS))
    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(bins(one), bins(other)))


def as_text(print_: Column) -> Column:
    """A fingerprint as text: five hexadecimal digits per bin."""
    return F.array_join(F.transform(print_, lambda v: F.lpad(F.hex(v), 5, "0")), "")
