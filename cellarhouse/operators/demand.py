"""How many units of each product will sell."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarhouse.functions.text import sku_key

FORECAST_CUTOFF = dt.date(2026, 5, 1)
FORECAST_MONTHS = 3
PAST_FORECASTS = 8  # earlier periods to learn from
# Months before a period, from and to, whose units say something about it: the latest
# period, the same months a year earlier, and the last one and two years.
SIGNALS = ((3, 0), (12, 9), (12, 0), (24, 0))


def _units(first: Column, last: Column, known_at: Column) -> Column:
    """Units dated from ``first`` to before ``last``, as far as known at ``known_at``."""
    counted = (F.col("order_date") >= first) & (F.col("order_date") < last) & (F.col("exported_at") < known_at.cast("timestamp_ntz"))
    return F.coalesce(F.sum(F.when(counted, F.col("quantity").cast("long"))), F.lit(0))


def product_demand_forecast(raw_orders: DataFrame, cutoff: dt.date = FORECAST_CUTOFF, months: int = FORECAST_MONTHS,
                            past: int = PAST_FORECASTS) -> DataFrame:
    """Units each known product is expected to sell in the ``months`` after ``cutoff``,
    and those it did sell.

    The forecast weighs a product's earlier sales. The weights are fitted by least
    squares to all products over ``past`` earlier periods, as each looked at its start;
    the driver only gets their sums of products. Rows dated or exported from the
    cutoff on change no forecast.
    """
    end = F.lit(cutoff)
    periods = []
    for n in range(past + 1):
        start = F.add_months(end, -months * n)
        signals = [_units(F.add_months(start, -a), F.add_months(start, -b), start) for a, b in SIGNALS]
        target = _units(start, F.add_months(start, months), end)
        periods.append(F.struct(F.lit(n).alias("n"), F.array(*signals, target).alias("units")))
    actual = (F.col("order_date") >= end) & (F.col("order_date") < F.add_months(end, months))
    is_known = (F.col("order_date") < end) & (F.col("exported_at") < end.cast("timestamp_ntz"))
    products = (raw_orders.where(F.col("prod_SKU").isNotNull()).groupBy(sku_key("prod_SKU").alias("prod_SKU"))
                .agg(F.array(*periods).alias("periods"), F.max(is_known).alias("known"),
                     F.coalesce(F.sum(F.when(actual, F.col("quantity").cast("long"))), F.lit(0)).alias("actual_units"))
                .where("known"))
    # Sums of whole numbers are exact, so the weights don't depend on how rows are spread.
    exact = lambda i: F.col("p.units")[i].cast("decimal(18,0)")
    count = len(SIGNALS)
    sums = [F.coalesce(F.sum(exact(i) * exact(j)), F.lit(0)).cast("double") for i in range(count) for j in range(count + 1)]
    moments = np.array(products.select(F.explode("periods").alias("p")).where("p.n > 0").agg(F.array(*sums)).first()[0]).reshape(count, count + 1)
    weights = np.linalg.lstsq(moments[:, :count], moments[:, count], rcond=None)[0].tolist()
    now = F.col("periods")[0]["units"]
    forecast = sum((now[i] * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))
    return products.select("prod_SKU", F.greatest(forecast, F.lit(0.0)).alias("forecast_units"), "actual_units")
