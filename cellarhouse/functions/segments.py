"""Customer and product segment labels: value bands, recency, tenure and age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarhouse.functions.calendar import whole_years
from cellarhouse.functions.text import col_

# Lifetime-value bands on total spend as (label, low, high), both ends
# inclusive. The edges are whole numbers, so spend between 499 and 500 or
# between 999 and 1000 falls in no band.
LTV_BANDS = (("High Value", 1000, None), ("Mid Value", 500, 999), ("Low Value", 1, 499))
NO_SPEND = "No Spend"

# Contiguous alternative that leaves no gaps between bands.
LTV_BANDS_CONTIGUOUS = (("High Value", 1000, None), ("Mid Value", 500, None), ("Low Value", 1, None))

# Recency thresholds in whole months before the reference time.
ACTIVE_MONTHS = 3
AT_RISK_MONTHS = 12

# Reference time of the reporting marts.
DEFAULT_AS_OF = dt.datetime(2026, 8, 1, 12, 0, 0)

# Tenure bands in days: under 365, 365 to 1095, over 1095.
TENURE_BANDS = (("Under 1 year", None, 364), ("1-3 years", 365, 1095), ("Over 3 years", 1096, None))

# Age bands in whole years; ages above MAX_AGE are treated as unknown.
AGE_BANDS = (("Under 25", None, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64), ("65+", 65, None))
MAX_AGE = 110
UNKNOWN = "Unknown"


def _band(value: Column, bands, otherwise: str) -> Column:
    expr = None
    for label, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def ltv_bucket(spend: str | Column = "cust_total_spend", bands=LTV_BANDS) -> Column:
    """Value band of a total spend; null spend is 'No Spend'."""
    return _band(col_(spend), bands, NO_SPEND)


def wall_clock(at: dt.date | dt.datetime | Column) -> Column:
    """``at`` as a timestamp without zone. It is passed as text, as Spark would
    read a Python datetime in the zone of the driver's machine."""
    return at if isinstance(at, Column) else F.lit(at.isoformat()).cast("timestamp_ntz")


def engagement_status(last_order: str | Column = "last_order_date",
                      as_of: dt.datetime | Column = DEFAULT_AS_OF,
                      active_months: int = ACTIVE_MONTHS,
                      at_risk_months: int = AT_RISK_MONTHS) -> Column:
    """'Active', 'At Risk' or 'Dormant' by the last order date.

    The date counts as midnight of its day and is compared with ``as_of``
    minus whole months (time of day kept, month ends clamped).
    """
    clock = wall_clock(as_of)
    last = col_(last_order).cast("timestamp_ntz")
    return (F.when(last >= F.timestamp_add("MONTH", F.lit(-active_months), clock), "Active")
             .when(last >= F.timestamp_add("MONTH", F.lit(-at_risk_months), clock), "At Risk")
             .otherwise("Dormant"))


def tenure_band(days: str | Column = "cust_tenure_days") -> Column:
    """'Under 1 year', '1-3 years' or 'Over 3 years' by tenure days; 'Unknown' if null."""
    return _band(col_(days), TENURE_BANDS, UNKNOWN)


def age_band(birth: str | Column, as_of: dt.date, max_age: int = MAX_AGE) -> Column:
    """Age band on ``as_of``; unknown for a missing or future birth date or an
    implausible age."""
    birth = col_(birth)
    on = F.lit(as_of).cast("date")
    age = whole_years(birth, on)
    known = birth.isNotNull() & (birth <= on) & (age <= max_age)
    return F.when(known, _band(age, AGE_BANDS, UNKNOWN)).otherwise(UNKNOWN)
