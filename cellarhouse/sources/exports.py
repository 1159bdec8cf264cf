"""Readers for the raw exports and the text-length quarantine.

Exports arrive as Parquet or as headed, comma-separated UTF-8 text. Either
way the declared schema is enforced: Parquet files whose columns, order or
types differ are refused, and CSV fields are bound by position to the
declared columns with malformed lines kept aside as unparseable.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarhouse.session import source_path
from cellarhouse.sources.schemas import SCHEMAS, TEXT_LIMITS

REJECT_REASON = "reject_reason"
QUARANTINED = "quarantined"
CORRUPT = "_corrupt_record"


class SchemaMismatch(ValueError):
    """An export's columns or types differ from the declared schema."""


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Refuse ``df`` unless its columns, their order and types are as declared.

    Nullability is not compared: every warehouse column may hold nulls.
    """
    got, want = _describe(df.schema), _describe(expected)
    if got != want:
        raise SchemaMismatch(f"{name}: expected columns {want}, got {got}")
    return df


# How CSV exports are read, in batch and as streams. Text may hold commas, line
# breaks and doubled quotes within quotes. An empty field is null, an empty pair
# of quotes is empty text.
CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "multiLine": "true",
               "escape": '"', "nullValue": "\0", "emptyValue": "", "encoding": "UTF-8"}


def csv_schema(name: str) -> T.StructType:
    """An export's columns as text, and one for lines with too few or too many fields."""
    return T.StructType([T.StructField(c, T.StringType()) for c in [*SCHEMAS[name].fieldNames(), CORRUPT]])


def _value(text: Column, kind: T.DataType, date_format: str, timestamp_format: str | None) -> Column:
    """``text`` as a value of its column's type; null if it doesn't fit."""
    if isinstance(kind, T.DateType):
        return F.try_to_timestamp(text, F.lit(date_format)).cast("date")
    if isinstance(kind, T.TimestampNTZType) and timestamp_format:
        return F.try_to_timestamp(text, F.lit(timestamp_format)).cast(kind)
    value = text.try_cast(kind)
    if isinstance(kind, T.DecimalType):  # more places than the column keeps would be rounded
        return F.when(text.try_cast("decimal(38,12)") == value, value)
    return value


def parse_csv(lines: DataFrame, name: str, date_format: str = "yyyy-MM-dd", timestamp_format: str | None = None) -> DataFrame:
    """Lines read with :func:`csv_schema` as the declared columns, with ``reject_reason`` and
    ``line``. A line with any value that doesn't fit its column is rejected whole:
    its columns are null and ``line`` holds its text. Other columns stay."""
    fields = SCHEMAS[name].fields
    last = fields[-1].name
    # Where line ends are mixed, the last field keeps a carriage return.
    whole = lines.withColumn(last, F.when(F.col(last) != "\r", F.regexp_replace(last, "\r$", "")))
    values = F.struct(*[_value(F.col(f.name), f.dataType, date_format, timestamp_format).alias(f.name) for f in fields])
    typed = whole.withColumn("_values", values)
    misfit = [F.col(f.name).isNotNull() & F.col("_values")[f.name].isNull() for f in fields]
    broken = F.col(CORRUPT).isNotNull() | reduce(or_, misfit)
    line = F.coalesce(F.col(CORRUPT), F.to_csv(F.struct(*[f.name for f in fields])))
    others = [c for c in lines.columns if c not in {*SCHEMAS[name].fieldNames(), CORRUPT}]
    return (typed.withColumn(REJECT_REASON, F.when(broken, F.lit("unparseable row"))).withColumn("line", F.when(broken, line))
            .select(*[F.when(F.col(REJECT_REASON).isNull(), F.col("_values")[f.name]).alias(f.name) for f in fields], *others, REJECT_REASON, "line"))


def read_export(spark: SparkSession, path: str, name: str, fmt: str | None = None,
                date_format: str = "yyyy-MM-dd",
                timestamp_format: str | None = None) -> DataFrame:
    """Read one raw export with its declared schema.

    Parquet input must already carry the declared schema. CSV input is read
    against it in permissive mode; a line that does not fit gets the reason
    'unparseable row' in ``reject_reason`` (null otherwise).
    """
    schema = SCHEMAS[name]
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "parquet":
        df = check_schema(spark.read.parquet(path), schema, name)
        return df.withColumn(REJECT_REASON, F.lit(None).cast("string"))
    if fmt != "csv":
        raise ValueError(f"unsupported export format {fmt!r}")
    lines = spark.read.schema(csv_schema(name)).options(**CSV_OPTIONS).csv(path)
    return parse_csv(lines, name, date_format, timestamp_format).drop("line")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the export called ``name`` from a folder of raw exports,
    declared columns only, without lines that could not be parsed."""
    df = read_export(spark, source_path(spark, source_dir, name), name)
    return df.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def length_violations(limits: dict[str, int]) -> Column:
    """Reason text for every column longer than its limit; null if none.

    Lengths are counted in characters; nulls always pass.
    """
    if not limits:
        return F.lit(None).cast("string")
    parts = [F.when(F.length(F.col(c)) > n, F.lit(f"{c} longer than {n} characters"))
             for c, n in limits.items()]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined != "", joined)


def mark_rejects(df: DataFrame, name: str) -> DataFrame:
    """Add ``reject_reason`` (parse or length faults) and ``quarantined``.

    Accepted rows keep every declared column unchanged.
    """
    limits = TEXT_LIMITS.get(name, {})
    existing = F.col(REJECT_REASON) if REJECT_REASON in df.columns else F.lit(None).cast("string")
    reason = F.coalesce(existing, length_violations(limits))
    return (df.withColumn(REJECT_REASON, reason)
              .withColumn(QUARANTINED, F.col(REJECT_REASON).isNotNull()))


def accepted(df: DataFrame, name: str) -> DataFrame:
    """Rows of an export that pass its declared text lengths, declared columns only."""
    marked = mark_rejects(df, name)
    return marked.where(~F.col(QUARANTINED)).select(*SCHEMAS[name].fieldNames())


def rejected(df: DataFrame, name: str) -> DataFrame:
    """Rows of an export that break a declared length, with the reason."""
    marked = mark_rejects(df, name)
    return marked.where(F.col(QUARANTINED)).select(*SCHEMAS[name].fieldNames(), REJECT_REASON)


def read_bank_feed(spark: SparkSession, path: str, **options) -> DataFrame:
    """Bank-statement lines: date, kind, payer or payee, memo, amount, export time."""
    return read_export(spark, path, "bank_feed", **options)


def read_order_details(spark: SparkSession, path: str, **options) -> DataFrame:
    """Point-of-sale order lines with customer and product fields repeated per line."""
    return read_export(spark, path, "order_details", **options)


def read_email_campaigns(spark: SparkSession, path: str, **options) -> DataFrame:
    """E-mail campaign report: one row per send, with counts and rates."""
    return read_export(spark, path, "email_campaigns", **options)


def read_facebook_daily(spark: SparkSession, path: str, **options) -> DataFrame:
    """Daily Facebook report: follows, interactions, link clicks, reach, visits."""
    return read_export(spark, path, "facebook_daily", **options)


def read_instagram_daily(spark: SparkSession, path: str, **options) -> DataFrame:
    """Daily Instagram report; interactions come before follows."""
    return read_export(spark, path, "instagram_daily", **options)


def read_event_calendar(spark: SparkSession, path: str, **options) -> DataFrame:
    """Special events as month/day/year text intervals with a name."""
    return read_export(spark, path, "event_calendar", **options)
