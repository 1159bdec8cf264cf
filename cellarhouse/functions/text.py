"""Text keys and the contact-cleaning rules of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail endings the warehouse accepts, compared without regard to case.
EMAIL_SUFFIXES = (".com", ".net", ".org", ".edu")

# ZIP codes are stored as integers and kept only when their decimal text,
# sign included, is this long.
ZIP_TEXT_LENGTH = 5


def col_(c: str | Column) -> Column:
    """A Column for a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Upper case with trailing spaces removed: the form used to compare names,
    SKUs and labels, so 'wn-1 ' and 'WN-1' match while leading spaces count."""
    return F.upper(F.rtrim(col_(c)))


def sku_key(c: str | Column = "prod_SKU") -> Column:
    """Product key: the SKU upper-cased with trailing spaces removed."""
    return fold(c)


def clean_email(c: str | Column = "cust_email", suffixes=EMAIL_SUFFIXES) -> Column:
    """Keep an address only if it ends in an accepted suffix, ignoring case.

    Nothing else is checked: no '@' test and no trimming, so a trailing space
    fails. Anything else becomes null.
    """
    lowered = F.lower(col_(c))
    ok = None
    for s in suffixes:
        test = lowered.endswith(s)
        ok = test if ok is None else (ok | test)
    return F.when(ok, col_(c))


def clean_zip(c: str | Column = "cust_zip", length: int = ZIP_TEXT_LENGTH) -> Column:
    """Keep an integer ZIP only when its decimal text has ``length`` characters.

    So 89501 and -1234 stay, while 2134 (a lost leading zero) and 123456 go.
    """
    return F.when(F.length(col_(c).cast("string")) == length, col_(c))


def is_guest_name(c: str | Column = "cust_first_name") -> Column:
    """True when the first name is the walk-in placeholder 'Guest' (any case)."""
    return fold(c) == "GUEST"


def full_name(first: str | Column = "cust_first_name",
              last: str | Column = "cust_last_name") -> Column:
    """First name, a space, last name; null when either part is null."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def sku_category(c: str | Column = "prod_SKU") -> Column:
    """Category code of a SKU: the letters before its number (``WN`` for
    ``wn-123456 ``); null when the key has no leading letters."""
    code = F.regexp_extract(sku_key(c), r"^([A-Z]+)", 1)
    return F.when(code != "", code)
