"""Declared schemas of the raw inputs and of the canonical price table."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COMPANY_PROFILES = _schema(
    ("symbol", StringType()),
    ("short_name", StringType()),
    ("long_name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("exchange", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("full_time_employees", IntegerType()),
    ("business_summary", StringType()),
    ("market_cap", LongType()),
    ("ebitda", LongType()),
    ("revenue_growth", DoubleType()),
    ("current_price", DoubleType()),
    ("profile_date", DateType()),
)

STOCK_PRICES = _schema(
    ("symbol", StringType()),
    ("trade_date", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("ingested_at", TimestampType()),
    ("source_file", StringType()),
)

LABOR_STATS = _schema(
    ("fips_code", StringType()),
    ("state_area", StringType()),
    ("report_date", StringType()),
    ("population", IntegerType()),
    ("labor_force", IntegerType()),
    ("labor_force_pct", DoubleType()),
    ("employed", IntegerType()),
    ("employed_pct", DoubleType()),
    ("unemployed", IntegerType()),
    ("unemployment_rate", DoubleType()),
)

PROFILE_UPDATES = _schema(
    ("update_id", LongType()),
    ("symbol", StringType()),
    ("effective_date", DateType()),
    ("city", StringType()),
    ("exchange", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("full_time_employees", IntegerType()),
    ("received_at", TimestampType()),
)

REGION_CODES = _schema(
    ("region_code", StringType()),
    ("state_fips", StringType()),
)

# The current price table: one row per symbol and trading day.
CURRENT_PRICES = _schema(
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("ingested_at", TimestampType()),
)

PRICE_VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close")
