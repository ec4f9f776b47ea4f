"""The stock performance fact and the reports over it.

The fact is the current price table restricted to known tickers and the calendar, with the
company's cleaned long name. The per-ticker whole-history figures (mean volume, VWAP) are one
aggregation by symbol joined back, not a window: the fact is never shuffled by ticker, and the
aggregate, one row per ticker, is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions import (
    day_name,
    iso_week,
    month_name,
    percent_change,
    round_half_up,
    safe_divide,
    title_case,
    weekday_sunday_zero,
)
from marketmart.operators import assign_keys, update_from
from marketmart.sources import date_series
from marketmart.plans.inputs import Inputs
from marketmart.store import TableStore, materialize

CALENDAR_START = "2000-01-01"
CALENDAR_END = "2030-12-31"

FACT_COLUMNS = [
    "fact_id",
    "symbol",
    "long_name",
    "date",
    "opening_price",
    "closing_price",
    "price_change",
    "price_change_pct",
    "volume",
]
FULL_FACT_COLUMNS = [*FACT_COLUMNS, "average_daily_volume", "vwap"]
FACT_PARTITIONING = {"year": "year(date)"}


def build_time_dim(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed by days since ``start`` + 1."""
    days = date_series(spark, start, end)
    dow = weekday_sunday_zero(F.col("date"))
    return days.select(
        (F.datediff("date", F.lit(start).cast("date")) + 1).cast("long").alias("time_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
        iso_week(F.col("date")).alias("week_of_year"),
        dow.alias("day_of_week"),
        month_name(F.col("date")).alias("month_name"),
        day_name(F.col("date")).alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def build_trading_calendar(time_dim: DataFrame, prices: DataFrame) -> DataFrame:
    """The calendar with the tickers that have a price row on each day, and their volume.

    Every day of the calendar is kept, so weekends, holidays and days missing from the feed show as 0
    tickers.
    """
    traded = prices.groupBy(F.col("trade_date").alias("date")).agg(F.count("*").alias("tickers"), F.sum("volume").alias("total_volume"))
    return time_dim.join(traded, "date", "left").select(*time_dim.columns, F.coalesce("tickers", F.lit(0)).cast("long").alias("tickers"), "total_volume")


def _in_calendar(date, start: str, end: str):
    return date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def _known_days(
    prices: DataFrame, companies: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Days of known tickers inside the calendar, with prices and volume.

    The calendar is contiguous, so joining it equals a date-range filter, applied before the join.
    Spark broadcasts the company side, one row per ticker, if it is small enough.
    """
    names = companies.select("symbol", title_case(F.col("long_name")).alias("long_name"))
    dated = prices.filter(_in_calendar(F.col("trade_date"), start, end))
    return dated.join(names, "symbol").select(
        "symbol",
        "long_name",
        F.col("trade_date").alias("date"),
        F.col("open").alias("opening_price"),
        F.col("close").alias("closing_price"),
        "volume",
    )


def _with_changes(days: DataFrame) -> DataFrame:
    o, c = F.col("opening_price"), F.col("closing_price")
    return days.withColumns({"price_change": c - o, "price_change_pct": percent_change(o, c)})


def fact_rows(
    prices: DataFrame, companies: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Unnumbered fact rows: known tickers inside the calendar."""
    return _with_changes(_known_days(prices, companies, start, end)).select(*FACT_COLUMNS[1:])


def build_stock_performance_fact(
    prices: DataFrame, companies: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Fact rows numbered by date, then symbol."""
    rows = fact_rows(prices, companies, start, end)
    return assign_keys(rows, "fact_id", ["date", "symbol"]).select(*FACT_COLUMNS)


def build_add_volume(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Joined update: each fact row takes the volume of its ticker-day price row."""
    base = fact.withColumn("volume", F.lit(None).cast("long")) if "volume" not in fact.columns else fact
    source = prices.select("symbol", F.col("trade_date").alias("date"), "volume")
    return update_from(base, source, ["symbol", "date"], {"volume": "volume"}).select(*FACT_COLUMNS)


def symbol_volume_stats(fact: DataFrame) -> DataFrame:
    """Per ticker: mean volume (rounded) and whole-history VWAP of the opening price."""
    weighted = F.col("volume").cast("double") * F.col("opening_price")
    stats = fact.groupBy("symbol").agg(
        F.avg("volume").alias("_avg_volume"),
        F.sum(weighted).alias("_weighted"),
        F.sum("volume").alias("_volume"),
    )
    return stats.select(
        "symbol",
        round_half_up(F.col("_avg_volume"), 0, "long").alias("average_daily_volume"),
        safe_divide(F.col("_weighted"), F.col("_volume").cast("double")).alias("vwap"),
    )


def build_vwap_by_symbol(fact: DataFrame) -> DataFrame:
    return symbol_volume_stats(fact).select("symbol", "vwap")


def build_price_fact(fact: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The fact with both whole-history figures from a single aggregation.

    ``rows`` are those of the fact before they were numbered, which are cheaper to aggregate.
    """
    return fact.join(symbol_volume_stats(fact if rows is None else rows), "symbol", "left").select(*FULL_FACT_COLUMNS)


def build_full_price_fact(
    prices: DataFrame, companies: DataFrame, materialize_input: bool = True, store: TableStore | None = None
) -> DataFrame:
    """The numbered fact with both whole-history figures.

    The rows are computed and stored once, or not at all with ``materialize_input=False``, which suits
    prices read from a stored table. They are shuffled once, by date, and what follows from other columns
    is added after that. The figures, one row per ticker, are stored first, in ``store`` if there is one:
    Spark then knows how small they are, and joins them without another shuffle.
    """
    rows = _known_days(prices, companies)
    if materialize_input:
        rows = materialize(rows)
    figures = symbol_volume_stats(rows)
    figures = store.write(figures, "ticker_figures") if store else materialize(figures)
    numbered = assign_keys(rows, "fact_id", ["date", "symbol"], materialize_input=False)
    return _with_changes(numbered).join(figures, "symbol", "left").select(*FULL_FACT_COLUMNS)


GRAINS = ("month", "quarter", "year")


def build_peak_trading_volume(fact: DataFrame, grains=GRAINS) -> DataFrame:
    """Total and largest ticker-day volume per month, quarter and year, ranked by total.

    The fact is aggregated once, by month; quarters and years roll up from the month rows.
    """
    monthly = fact.groupBy(F.trunc("date", "month").alias("period_start")).agg(
        F.sum("volume").alias("total_volume"), F.max("volume").alias("max_volume")
    )
    parts = []
    for grain in grains:
        start = F.col("period_start") if grain == "month" else F.trunc("period_start", grain)
        parts.append(
            monthly.groupBy(start.alias("period_start"))
            .agg(F.sum("total_volume").alias("total_volume"), F.max("max_volume").alias("max_volume"))
            .withColumn("grain", F.lit(grain))
        )
    periods = parts[0]
    for part in parts[1:]:
        periods = periods.unionByName(part)
    rank = F.rank().over(Window.partitionBy("grain").orderBy(F.col("total_volume").desc_nulls_last()))
    return periods.select(
        "grain",
        "period_start",
        F.col("total_volume").cast("long").alias("total_volume"),
        F.col("max_volume").cast("long").alias("max_volume"),
        rank.cast("int").alias("volume_rank"),
    )


def build_sector_monthly_volume(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Traded volume per sector and month, and each month's rank within its sector.

    The fact is first summed by ticker and month, so the join sees no single days. Companies
    without a sector form one group. Months without any known volume rank last.
    """
    month = F.trunc("date", "month").alias("month_start")
    by_symbol = fact.groupBy("symbol", month).agg(F.sum("volume").alias("total_volume"))
    by_sector = by_symbol.join(companies.select("symbol", "sector"), "symbol").groupBy("sector", "month_start")
    rank = F.rank().over(Window.partitionBy("sector").orderBy(F.col("total_volume").desc_nulls_last()))
    return by_sector.agg(F.sum("total_volume").alias("total_volume")).withColumn("volume_rank", rank)


def with_daily_returns(prices: DataFrame) -> DataFrame:
    """``prices`` plus previous_close and daily_return, on the latest earlier day that has a close.

    ``prices`` has one row per ticker and day, so a ticker's window holds its trading days only.
    The return is a fraction, and NULL if either close is unknown or the earlier one is 0.
    """
    earlier = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    closes = prices.withColumn("previous_close", F.last("close", ignorenulls=True).over(earlier))
    return closes.withColumn("daily_return", safe_divide(F.col("close"), F.col("previous_close")) - 1)


def build_symbol_daily_returns(prices: DataFrame) -> DataFrame:
    """Every ticker-day's close, the close before it, and the return between them."""
    return with_daily_returns(prices).select("symbol", "trade_date", "close", "previous_close", "daily_return")


def build_price_volume_relationship(fact: DataFrame) -> DataFrame:
    """Per ticker: Pearson correlation of volume with signed and absolute percent change.

    Built from sample covariance and standard deviations, so a constant column yields NULL
    instead of failing; all three aggregates merge map-side.
    """
    both = F.col("volume").isNotNull() & F.col("price_change_pct").isNotNull()
    v = F.when(both, F.col("volume").cast("double"))
    p = F.when(both, F.col("price_change_pct"))
    a = F.when(both, F.abs(F.col("price_change_pct")))
    stats = fact.groupBy("symbol").agg(
        F.count_if(both).alias("n_rows"),
        F.covar_samp(v, p).alias("_cov_p"),
        F.covar_samp(v, a).alias("_cov_a"),
        F.stddev_samp(v).alias("_sd_v"),
        F.stddev_samp(p).alias("_sd_p"),
        F.stddev_samp(a).alias("_sd_a"),
    )
    return stats.select(
        "symbol",
        F.col("n_rows").cast("long").alias("n_rows"),
        safe_divide(F.col("_cov_p"), F.col("_sd_v") * F.col("_sd_p")).alias("corr_signed"),
        safe_divide(F.col("_cov_a"), F.col("_sd_v") * F.col("_sd_a")).alias("corr_abs"),
    )


def build_dropped_price_rows(
    prices: DataFrame, companies: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Valid price rows the fact leaves out: unknown ticker, else outside the calendar."""
    known = companies.select("symbol", F.lit(True).alias("_known"))
    joined = prices.select("symbol", "trade_date").join(known, "symbol", "left")
    reason = F.when(F.col("_known").isNull(), "unknown_symbol").when(
        ~_in_calendar(F.col("trade_date"), start, end), "outside_calendar"
    )
    return joined.select("symbol", "trade_date", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def _fact_prices(inputs: Inputs) -> DataFrame:
    """The current prices with just the columns the fact uses."""
    return inputs.prices_with("open", "close", "volume")


def trading_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension with how much of the market traded on each day."""
    return build_trading_calendar(build_time_dim(spark), Inputs(spark, source_dir).prices_with("volume"))


def stock_performance_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the daily stock performance fact, partitioned by year."""
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "stock_performance_fact")
    fact = build_stock_performance_fact(_fact_prices(inputs), inputs.companies)
    return store.write(fact, "stock_performance_fact", FACT_PARTITIONING)


def add_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's volume restored by a joined update from the price rows."""
    inputs = Inputs(spark, source_dir)
    fact = build_stock_performance_fact(_fact_prices(inputs), inputs.companies).drop("volume")
    return build_add_volume(fact, _fact_prices(inputs))


def add_average_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with each ticker's mean daily volume."""
    inputs = Inputs(spark, source_dir)
    return build_full_price_fact(_fact_prices(inputs), inputs.companies).drop("vwap")


def vwap_by_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-history VWAP of the opening price per ticker."""
    inputs = Inputs(spark, source_dir)
    return build_vwap_by_symbol(fact_rows(_fact_prices(inputs), inputs.companies))


def add_vwap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with mean daily volume and VWAP."""
    inputs = Inputs(spark, source_dir)
    return build_full_price_fact(_fact_prices(inputs), inputs.companies)


def price_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the full stock performance fact, partitioned by year."""
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "price_fact_build")
    fact = build_full_price_fact(_fact_prices(inputs), inputs.companies)
    return store.write(fact, "stock_performance_fact", FACT_PARTITIONING)


def peak_trading_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and peak ticker-day volume per month, quarter and year."""
    inputs = Inputs(spark, source_dir)
    return build_peak_trading_volume(fact_rows(_fact_prices(inputs), inputs.companies))


def sector_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traded volume per sector and month, ranked within the sector."""
    inputs = Inputs(spark, source_dir)
    return build_sector_monthly_volume(fact_rows(inputs.prices_with("volume", "open", "close"), inputs.companies), inputs.companies)


def symbol_daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close-to-close return of every ticker-day."""
    return build_symbol_daily_returns(Inputs(spark, source_dir).prices_with("close"))


def price_volume_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-ticker correlation of volume with daily percent change."""
    inputs = Inputs(spark, source_dir)
    return build_price_volume_relationship(fact_rows(_fact_prices(inputs), inputs.companies))


def dropped_price_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid price rows missing from the fact, with the reason."""
    inputs = Inputs(spark, source_dir)
    return build_dropped_price_rows(inputs.prices_with(), inputs.companies)
