"""Loading jobs for the raw inputs and the price-feed profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart import sources
from marketmart.plans.inputs import Inputs
from marketmart.sources.readers import check_each_file
from marketmart.sources.schemas import COMPANY_PROFILES, PRICE_VALUE_COLUMNS
from marketmart.store import TableStore, materialize

PRICE_PARTITIONING = {"trade_year": "year(trade_date)"}


def build_price_feed_duplicates(raw_prices: DataFrame) -> DataFrame:
    """Ticker-days delivered more than once: counts, arrival span and whether values changed.

    A ticker-day is ``revised`` if any value column has two different values, or a value in some
    records and NULL in others. Records with the same arrival time are copies, so they are first
    reduced to one, and the wide comparison sees each version once.
    """
    values = (*PRICE_VALUE_COLUMNS, "volume")
    versions = (
        sources.valid_price_records(raw_prices)
        .groupBy("symbol", "trade_date", "ingested_at")
        .agg(F.count(F.lit(1)).alias("copies"), *[F.max(c).alias(c) for c in values])
    )
    per_day = versions.groupBy("symbol", "trade_date").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        *[F.min(c).alias(f"_low_{c}") for c in values],
        *[F.max(c).alias(f"_high_{c}") for c in values],
        *[F.count(c).alias(f"_known_{c}") for c in values],
    )
    differs = [
        ~F.col(f"_low_{c}").eqNullSafe(F.col(f"_high_{c}")) | ((F.col(f"_known_{c}") > 0) & (F.col(f"_known_{c}") < F.col("versions")))
        for c in values
    ]
    return per_day.filter(F.col("raw_rows") > 1).select(
        "symbol",
        "trade_date",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("versions").cast("long").alias("versions"),
        "first_ingested_at",
        "last_ingested_at",
        reduce(Column.__or__, differs).alias("revised"),
    )


def build_price_feed_gaps(prices: DataFrame) -> DataFrame:
    """Stretches of trading days on which a listed ticker has no row.

    A ticker is listed from its first to its last row. A trading day is a date on which at least half
    of the tickers listed then have a row, so no calendar of holidays is needed. Other dates neither
    count nor end a stretch. ``prices`` has one row per ticker and day, and is read several times.
    """
    spans = prices.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    # One row per date from here on, however many tickers there are.
    present = prices.groupBy("trade_date").agg(F.count("*").alias("present"))
    started = spans.groupBy(F.col("first").alias("trade_date")).agg(F.count("*").alias("started"))
    ended = spans.groupBy(F.col("last").alias("trade_date")).agg(F.count("*").alias("ended"))
    sofar, before = (Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    listed = F.sum(F.coalesce("started", F.lit(0))).over(sofar) - F.coalesce(F.sum(F.coalesce("ended", F.lit(0))).over(before), F.lit(0))
    dates = present.join(started, "trade_date", "left").join(ended, "trade_date", "left")
    dates = dates.withColumn("trading", 2 * F.col("present") >= listed).withColumn("number", F.count_if("trading").over(sofar))
    dates = materialize(dates.select("trade_date", "trading", "number"))

    # Trading days are numbered, so those missing between two rows follow from their numbers.
    own = prices.select("symbol", "trade_date").join(dates, "trade_date").join(spans, "symbol")
    own = own.filter(F.col("trading") | F.col("trade_date").isin(F.col("first"), F.col("last")))
    following = F.lead(F.struct("trading", "number")).over(Window.partitionBy("symbol").orderBy("trade_date"))
    next_present = following["number"] - F.when(following["trading"], 1).otherwise(0)
    gaps = own.select("symbol", (F.col("number") + 1).alias("start"), next_present.alias("end")).filter("end >= start")
    days = dates.filter("trading")
    starts = days.select(F.col("number").alias("start"), F.col("trade_date").alias("gap_start"))
    ends = days.select(F.col("number").alias("end"), F.col("trade_date").alias("gap_end"))
    missing = (F.col("end") - F.col("start") + 1).alias("missing_days")
    return gaps.join(starts, "start").join(ends, "end").select("symbol", "gap_start", "gap_end", missing)


def build_labor_rejects(raw_labor: DataFrame) -> DataFrame:
    """Labour rows whose report date text does not parse (NULL text included)."""
    parsed = sources.parse_iso_date(F.col("report_date"))
    return raw_labor.filter(parsed.isNull()).select(
        "fips_code",
        "state_area",
        F.col("report_date").alias("report_date_text"),
        F.when(F.col("report_date").isNull(), "missing_report_date")
        .otherwise("invalid_report_date")
        .alias("reason"),
    )


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def load_company_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the profiles under the declared schema and store the canonical company table."""
    inputs = Inputs(spark, source_dir)
    check_each_file(inputs.companies, COMPANY_PROFILES)
    return TableStore.for_job(spark, "load_company_profiles").write(inputs.companies, "companies")


def load_stock_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current price table (partitioned by trade year) and the rejected records."""
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "load_stock_prices")
    store.write(sources.price_quarantine(inputs.raw_prices), "price_quarantine")
    return store.write(inputs.prices, "prices", PRICE_PARTITIONING)


def price_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw price records rejected for an unparseable trade date."""
    return sources.price_quarantine(Inputs(spark, source_dir).raw_prices)


def load_labor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the canonical labour table and report rows whose date does not parse."""
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "load_labor_stats")
    store.write(build_labor_rejects(inputs.raw_labor), "labor_rejects")
    return store.write(inputs.labor, "labor")


def price_feed_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of ticker-days delivered more than once."""
    return build_price_feed_duplicates(Inputs(spark, source_dir).raw_prices)


def price_feed_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holes in each ticker's price history."""
    return build_price_feed_gaps(materialize(Inputs(spark, source_dir).prices_with()))
