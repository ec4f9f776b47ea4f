"""Readers for the raw tables and the shared cleaning steps of the price feed.

The price feed delivers a ticker-day many times (intraday snapshots, re-sent copies, late
corrections). Every price-derived table works on the *current* record of each ticker-day: the one
received last. That reduction is an aggregation on ``(symbol, trade_date)``, so Spark combines
snapshots map-side before the shuffle and the busiest ticker spreads over its trading days.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmart.sources.schemas import (
    COMPANY_PROFILES,
    CURRENT_PRICES,
    LABOR_STATS,
    PRICE_VALUE_COLUMNS,
    PROFILE_UPDATES,
    REGION_CODES,
    STOCK_PRICES,
)

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class SchemaMismatchError(ValueError):
    """The stored files do not carry the declared columns and types."""


def table_path(source_dir: str, table: str) -> str:
    """Path of one raw table inside a folder holding one Parquet file per table."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` under ``schema``, failing when the files declare other columns or types.

    Only the file footers are consulted for the check, by tasks that share them out. A file with
    other types or more columns fails it. Nullability is not compared: every column of the raw
    inputs may be NULL. :func:`check_each_file` also finds files that lack a column.
    """
    try:
        found = spark.read.format(fmt).option("mergeSchema", True).load(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatchError(f"{path}: the files differ in the type of a column") from error
    want = [(f.name, f.dataType) for f in schema.fields]
    have = [(f.name, f.dataType) for f in found.fields]
    if have != want:
        raise SchemaMismatchError(f"{path}: expected {want}, found {have}")
    return spark.read.format(fmt).schema(schema).load(path)


def check_each_file(df: DataFrame, schema: StructType, fmt: str = "parquet") -> None:
    """Fail if any file behind ``df`` has other columns than ``schema``.

    Looks at one file after another, several at a time, so it suits tables of up to some thousand
    files.
    """
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda file: read_table(df.sparkSession, file, schema, fmt), df.inputFiles()))


def read_company_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, COMPANY_PROFILES, fmt)


def read_stock_prices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, STOCK_PRICES, fmt)


def read_labor_stats(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, LABOR_STATS, fmt)


def read_profile_updates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, PROFILE_UPDATES, fmt)


def read_region_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, REGION_CODES, fmt)


def parse_iso_date(text: Column) -> Column:
    """Date written exactly ``yyyy-MM-dd``; any other layout, an impossible date or NULL gives NULL."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def valid_price_records(raw: DataFrame) -> DataFrame:
    """Raw price records whose trade date parses, with ``trade_date`` as a date."""
    return raw.withColumn("trade_date", parse_iso_date(F.col("trade_date"))).filter(
        F.col("trade_date").isNotNull()
    )


def price_quarantine(raw: DataFrame) -> DataFrame:
    """Raw price records rejected because their trade date text is not a valid date."""
    return raw.filter(parse_iso_date(F.col("trade_date")).isNull()).select(
        "symbol",
        F.col("trade_date").alias("trade_date_text"),
        "ingested_at",
        "source_file",
        F.lit("invalid_trade_date").alias("reason"),
    )


def clean_prices(df: DataFrame) -> DataFrame:
    """NaN prices become NULL and a negative volume becomes NULL (for the columns present)."""
    fixes = {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in PRICE_VALUE_COLUMNS if c in df.columns}
    if "volume" in df.columns:
        fixes["volume"] = F.when(F.col("volume") >= 0, F.col("volume"))
    return df.withColumns(fixes)


def latest_records(records: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the latest ``ingested_at`` and the ``values`` of the record that has it."""
    latest = [F.max_by(c, "ingested_at").alias(c) for c in values]
    return records.groupBy(*keys).agg(F.max("ingested_at").alias("ingested_at"), *latest)


def current_prices(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(symbol, trade_date)``: the valid record with the latest ``ingested_at``.

    Records equal in symbol, trade date and arrival time are copies, so taking every value with
    ``max_by(value, ingested_at)`` gives the latest record (a NULL value of that record included).
    Each ``max_by`` keeps a fixed-width buffer, so the reduction is a code-generated hash
    aggregate whose partial (map-side) step collapses intraday snapshots before the shuffle.

    ``columns`` picks the value columns to carry (default: all). The latest record is chosen by
    arrival time alone, so a narrower struct gives the same rows, and since column pruning cannot
    look inside the aggregated struct, naming the columns is what keeps the scan narrow.
    """
    wanted = list(PRICE_VALUE_COLUMNS) + ["volume"] if columns is None else list(columns)
    values = [c for c in (*PRICE_VALUE_COLUMNS, "volume") if c in wanted]
    out = latest_records(valid_price_records(raw), ["symbol", "trade_date"], values)
    return clean_prices(out).select(*[c for c in CURRENT_PRICES.fieldNames() if c in out.columns])


def labor_rows(raw: DataFrame) -> DataFrame:
    """Labour statistics as given, with ``report_date`` parsed from ``yyyy-MM-dd`` text."""
    return raw.withColumn("report_date", parse_iso_date(F.col("report_date")))


def date_series(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in a column ``date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
