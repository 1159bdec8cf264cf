"""Seeded, repeatable hashes for perturbation and pseudonyms.

Everything is a built-in digest over text, so the same seed and row always
give the same result on any executor, in any run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarhouse.functions.text import col_


def hash_text(*parts: Column, sep: str = "|") -> Column:
    """The parts joined by ``sep`` with nulls written as empty text."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def bounded_draw(text: Column, modulus: int) -> Column:
    """An integer in 0..modulus-1 from the first 8 hex digits of MD5(text)."""
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(modulus)).cast("int")


def scale_money(amount: str | Column, k: Column) -> Column:
    """``amount * (1 + k/100)`` rounded half away from zero to cents."""
    factor = (F.lit(100) + k).cast("decimal(5,0)")
    return F.round(col_(amount) * factor / F.lit(100), 2).cast("decimal(12,2)")


def salted_digest(salt: str, value: Column, length: int = 12, sep: str = ":") -> Column:
    """First ``length`` hex characters of SHA-256(salt + sep + value)."""
    text = F.concat(F.lit(salt), F.lit(sep), value.cast("string"))
    return F.substring(F.sha2(text, 256), 1, length)
