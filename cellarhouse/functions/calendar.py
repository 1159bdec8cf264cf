"""Calendar expressions: week numbers, seasons, periods and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarhouse.functions.text import col_

# Month numbers of each season.
SEASONS = (("Winter", (12, 1, 2)), ("Spring", (3, 4, 5)), ("Summer", (6, 7, 8)))
OTHER_SEASON = "Fall"

# Fixed-date holidays as (month, day), and the years they are observed in.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))
HOLIDAY_YEARS = range(2021, 2027)


def week_of_year(d: str | Column) -> Column:
    """Week number where weeks start on Sunday and week 1 holds 1 January.

    With w the weekday of that year's 1 January counted Sunday 1 to
    Saturday 7: floor((day_of_year + w - 2) / 7) + 1. 2024-12-31 is week 53.
    """
    d = col_(d)
    w = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + w - 2) / 7) + 1).cast("int")


def weekday_monday_one(d: str | Column) -> Column:
    """Weekday number from Monday 1 to Sunday 7."""
    return (F.weekday(col_(d)) + 1).cast("int")


def season(d: str | Column) -> Column:
    """'Winter' (December to February), 'Spring', 'Summer' or 'Fall'."""
    m = F.month(col_(d))
    expr = None
    for name, months in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER_SEASON)


def is_weekend(d: str | Column) -> Column:
    """'Yes' on Saturday and Sunday, else 'No'."""
    return F.when(F.dayofweek(col_(d)).isin(1, 7), "Yes").otherwise("No")


def is_holiday(d: str | Column, holidays=HOLIDAYS, years=HOLIDAY_YEARS) -> Column:
    """True on the fixed-date holidays in the observed years, else false."""
    d = col_(d)
    on_date = None
    for m, day in holidays:
        t = (F.month(d) == m) & (F.dayofmonth(d) == day)
        on_date = t if on_date is None else (on_date | t)
    in_years = F.year(d).between(min(years), max(years))
    return F.coalesce(on_date & in_years, F.lit(False))


def month_start(d: str | Column) -> Column:
    """First day of the month holding ``d``."""
    return F.trunc(col_(d), "month")


def quarter_start(d: str | Column) -> Column:
    """First day of the calendar quarter holding ``d``."""
    return F.trunc(col_(d), "quarter")


def period_start(d: str | Column, grain: str) -> Column:
    """First day of the month, quarter or year holding ``d``."""
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(col_(d), grain)


def whole_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years completed from ``birth`` to ``on`` (birthdays count on the day)."""
    birth, on = col_(birth), col_(on)
    before_birthday = ((F.month(on) < F.month(birth))
                       | ((F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))))
    return (F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def parse_mdy(c: str | Column) -> Column:
    """Date from month/day/year text with or without leading zeros; null if
    the text does not parse."""
    return F.try_to_timestamp(F.trim(col_(c)), F.lit("M/d/yyyy")).cast("date")
