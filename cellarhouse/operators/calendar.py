"""Special-events calendar and the date dimension.

Interval logic is turned into equi-joins on days: an event covers the days of
``sequence(start, end)``, so tagging dates or finding overlaps never needs a
nested-loop or cross join, whatever the number of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.functions.calendar import (is_holiday, is_weekend, parse_mdy, season,
                                            week_of_year, weekday_monday_one)

CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

EVENT_COLUMNS = ["event_start_date", "event_end_date", "special_event_name"]


class OverlappingEvents(ValueError):
    """Two special events share a day, which would give that day two events."""


def parse_events(raw_events: DataFrame) -> DataFrame:
    """Parse month/day/year text and mark rows that cannot be used.

    Adds ``reject_reason``: 'unparseable date' or 'end before start', else null.
    """
    start, end = parse_mdy("event_start_date"), parse_mdy("event_end_date")
    reason = (F.when(start.isNull() | end.isNull(), "unparseable date")
              .when(end < start, "end before start"))
    return raw_events.select(start.alias("event_start_date"), end.alias("event_end_date"),
                             "special_event_name", reason.alias("reject_reason"),
                             F.col("event_start_date").alias("raw_start"),
                             F.col("event_end_date").alias("raw_end"))


def load_event_calendar(raw_events: DataFrame) -> DataFrame:
    """Dated event intervals (both ends inclusive); names are never truncated."""
    parsed = parse_events(raw_events)
    return parsed.where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)


def rejected_events(raw_events: DataFrame) -> DataFrame:
    """Event rows that cannot be used, as given, with the reason."""
    parsed = parse_events(raw_events)
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        F.col("raw_start").alias("event_start_date"), F.col("raw_end").alias("event_end_date"),
        "special_event_name", "reject_reason")


def calendar_overlaps(events: DataFrame) -> DataFrame:
    """Every unordered pair of event rows whose intervals share a day.

    Two intervals overlap exactly when one starts inside the other, so each
    event's days are equi-joined with the other events' start dates: the work
    is proportional to event days plus overlapping pairs. Identical rows are
    grouped with a count first, so each pair of identical rows appears once.
    """
    groups = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    a = groups.select(*[F.col(c).alias("a_" + c) for c in EVENT_COLUMNS + ["n"]],
                      F.explode(F.sequence("event_start_date", "event_end_date")).alias("day"))
    b = groups.select(*[F.col(c).alias("b_" + c) for c in EVENT_COLUMNS + ["n"]])
    joined = a.join(b, a.day == b.b_event_start_date)
    key_a = F.struct("a_event_start_date", "a_special_event_name", "a_event_end_date")
    key_b = F.struct("b_event_start_date", "b_special_event_name", "b_event_end_date")
    # b starts inside a. When both start on the same day the pair is found
    # twice; keep the orientation whose first element sorts lower.
    distinct_pairs = joined.where((F.col("a_event_start_date") < F.col("b_event_start_date"))
                                  | (key_a < key_b))
    between = distinct_pairs.select(
        F.col("a_event_start_date").alias("first_start"), F.col("a_event_end_date").alias("first_end"),
        F.col("a_special_event_name").alias("first_name"),
        F.col("b_event_start_date").alias("second_start"), F.col("b_event_end_date").alias("second_end"),
        F.col("b_special_event_name").alias("second_name"),
        (F.col("a_n") * F.col("b_n")).alias("pairs"))
    within = groups.where(F.col("n") > 1).select(
        F.col("event_start_date").alias("first_start"), F.col("event_end_date").alias("first_end"),
        F.col("special_event_name").alias("first_name"),
        F.col("event_start_date").alias("second_start"), F.col("event_end_date").alias("second_end"),
        F.col("special_event_name").alias("second_name"),
        (F.col("n") * (F.col("n") - 1) / 2).cast("bigint").alias("pairs"))
    both = between.unionByName(within)
    # One output row per pair of input rows.
    return (both.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("pairs").cast("int"))))
            .drop("_i", "pairs"))


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_key"))


def dim_date(spark: SparkSession, events: DataFrame, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Date dimension: calendar parts, season, weekend and holiday flags and the
    special event covering each day."""
    days = date_spine(spark, start, end)
    covered = events.select(F.explode(F.sequence("event_start_date", "event_end_date")).alias("date_key"),
                            "special_event_name")
    d = F.col("date_key")
    return (days.join(covered, "date_key", "left")
            .select(d,
                    F.year(d).alias("year"),
                    F.month(d).alias("month_num"),
                    F.date_format(d, "MMMM").alias("month_name"),
                    F.dayofmonth(d).alias("day"),
                    F.date_format(d, "EEEE").alias("day_of_week_name"),
                    weekday_monday_one(d).alias("day_of_week_num"),
                    F.quarter(d).alias("quarter"),
                    week_of_year(d).alias("week_num"),
                    season(d).alias("season"),
                    is_weekend(d).alias("is_weekend"),
                    is_holiday(d).alias("is_holiday"),
                    F.col("special_event_name").alias("special_event")))


def require_no_overlaps(events: DataFrame) -> None:
    """Raise :class:`OverlappingEvents` when any two events share a day."""
    first = calendar_overlaps(events).limit(1).collect()
    if first:
        raise OverlappingEvents(f"special events overlap: {first[0].asDict()}")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

LOAD_EVENT_CALENDAR_SQL = """
SELECT CAST(strptime(event_start_date, '%m/%d/%Y') AS DATE) AS event_start_date,
       CAST(strptime(event_end_date, '%m/%d/%Y') AS DATE) AS event_end_date,
       special_event_name
FROM event_calendar
WHERE try_strptime(event_start_date, '%m/%d/%Y') IS NOT NULL
  AND try_strptime(event_end_date, '%m/%d/%Y') IS NOT NULL
  AND try_strptime(event_end_date, '%m/%d/%Y') >= try_strptime(event_start_date, '%m/%d/%Y')
"""

CALENDAR_OVERLAP_CHECK_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS rid, * FROM ({LOAD_EVENT_CALENDAR_SQL}))
SELECT a.event_start_date AS first_start, a.event_end_date AS first_end,
       a.special_event_name AS first_name, b.event_start_date AS second_start,
       b.event_end_date AS second_end, b.special_event_name AS second_name
FROM e a JOIN e b
  ON a.rid <> b.rid AND a.event_start_date <= b.event_end_date AND b.event_start_date <= a.event_end_date
WHERE (a.event_start_date, a.special_event_name, a.event_end_date)
      < (b.event_start_date, b.special_event_name, b.event_end_date)
   OR ((a.event_start_date, a.special_event_name, a.event_end_date)
       = (b.event_start_date, b.special_event_name, b.event_end_date) AND a.rid < b.rid)
"""

DIM_DATE_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM generate_series(DATE '2018-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
ev AS ({LOAD_EVENT_CALENDAR_SQL})
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month_num,
       strftime(date_key, '%B') AS month_name, CAST(day(date_key) AS INTEGER) AS day,
       strftime(date_key, '%A') AS day_of_week_name, CAST(isodow(date_key) AS INTEGER) AS day_of_week_num,
       CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(floor((dayofyear(date_key) + dayofweek(date_trunc('year', date_key)) + 1 - 2) / 7) + 1
            AS INTEGER) AS week_num,
       CASE WHEN month(date_key) IN (12, 1, 2) THEN 'Winter'
            WHEN month(date_key) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date_key) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       CASE WHEN isodow(date_key) IN (6, 7) THEN 'Yes' ELSE 'No' END AS is_weekend,
       (year(date_key) BETWEEN 2021 AND 2026
        AND ((month(date_key) = 1 AND day(date_key) = 1) OR (month(date_key) = 7 AND day(date_key) = 4)
             OR (month(date_key) = 12 AND day(date_key) = 25))) AS is_holiday,
       ev.special_event_name AS special_event
FROM days LEFT JOIN ev ON days.date_key BETWEEN ev.event_start_date AND ev.event_end_date
"""

CALENDAR_REFRESH_SQL = f"""
SELECT * FROM (VALUES
  ('special_events_calendar', (SELECT count(*) FROM ({LOAD_EVENT_CALENDAR_SQL})), 'succeeded'),
  ('dim_date', (SELECT count(*) FROM ({DIM_DATE_SQL})), 'succeeded')
) t(table_name, rows_written, status)
"""
