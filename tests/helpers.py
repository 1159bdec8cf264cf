"""Comparison helpers: Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["order_details", "bank_feed", "email_campaigns", "facebook_daily",
              "instagram_daily", "event_calendar"]


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` (e.g. 'sf0.01')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    as_text = lambda x: str(float(x)) if isinstance(x, decimal.Decimal) else str(x)
    return sorted(records, key=lambda r: tuple((x is None, as_text(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(_norm(v) for v in r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, _rows([tuple(_norm(v) for v in r) for r in rel.fetchall()])


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        # Sums are exact; means have six places, and the last one may be rounded differently.
        means = min(a.as_tuple().exponent, b.as_tuple().exponent) <= -6
        return abs(a - b) <= (decimal.Decimal("0.000001") if means else 0)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(df, con, sql: str, tol: float = 1e-6) -> None:
    """Same columns, row count and values in any order; decimals exactly, floats within ``tol``."""
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    for i, (g, e) in enumerate(zip(got, expected)):
        ok = len(g) == len(e) and all(_close(x, y, tol) for x, y in zip(g, e))
        assert ok, f"row {i} differs:\n spark {g}\n duck  {e}"
