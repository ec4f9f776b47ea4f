"""Reports that bring the price feed, company attributes and labour statistics together.

Each side is reduced to the grain of the report before it meets the others: months for the market
against unemployment, tickers for risk scores. Only the fact with its company history joins daily
rows, to the few attribute versions of their ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions import round_half_up, safe_divide
from marketmart.plans.events import move_volatility, risk_level
from marketmart.plans.facts import FACT_PARTITIONING, build_symbol_daily_returns, fact_rows, with_daily_returns
from marketmart.plans.history import build_company_scd2_history
from marketmart.plans.inputs import Inputs
from marketmart.plans.labor import DEFAULT_REPORT_DATE
from marketmart.store import TableStore

LONGEST_LAG = 12
VERSIONED = ["valid_from", "headquarters", "exchange", "sector", "industry", "full_time_employees"]


def build_return_risk_scores(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Per ticker, the volatility of its close-to-close returns beside that of its daily moves.

    Both come from one pass: the returns need the prices grouped by ticker, and the aggregation
    keeps that grouping. ``level_changed`` marks tickers whose risk level differs between the two.
    """
    scores = with_daily_returns(prices).groupBy("symbol").agg(
        F.count("daily_return").alias("return_count"),
        F.stddev_samp("daily_return").alias("return_volatility"),
        move_volatility().alias("move_volatility"),
    )
    sectors = companies.select("symbol", F.col("sector").alias("related_sector"))
    levels = {f"{kind}_risk_level": risk_level(F.col(f"{kind}_volatility")) for kind in ("return", "move")}
    return scores.join(sectors, "symbol", "left").withColumns(levels).select(
        "symbol",
        "related_sector",
        "return_count",
        "return_volatility",
        "return_risk_level",
        "move_volatility",
        "move_risk_level",
        (F.col("return_risk_level") != F.col("move_risk_level")).alias("level_changed"),
    )


def build_unemployment_changes(labor: DataFrame) -> DataFrame:
    """Per month, the mean change of the areas' unemployment rates since the month before.

    An area's rate is the mean of the different values reported for it in the month, so repeated
    rows don't count. Areas without a rate in both months are left out.
    """
    month = F.trunc("report_date", "month").alias("month_start")
    known = labor.filter("report_date IS NOT NULL AND fips_code IS NOT NULL AND NOT isnan(unemployment_rate)")
    reported = known.select("fips_code", month, "unemployment_rate").distinct()
    rates = reported.groupBy("fips_code", "month_start").agg(F.avg("unemployment_rate").alias("rate"))
    by_month = Window.partitionBy("fips_code").orderBy("month_start")
    follows = F.lag("month_start").over(by_month) == F.add_months("month_start", -1)
    changes = rates.withColumn("change", F.when(follows, F.col("rate") - F.lag("rate").over(by_month)))
    return changes.filter("change IS NOT NULL").groupBy("month_start").agg(F.avg("change").alias("unemployment_change"))


def build_monthly_market_and_labor(returns: DataFrame, labor: DataFrame) -> DataFrame:
    """Mean daily return and mean unemployment change of every month that has either."""
    market = (
        returns.filter("daily_return IS NOT NULL")
        .groupBy(F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.avg("daily_return").alias("market_return"))
    )
    return market.join(build_unemployment_changes(labor), "month_start", "full")


def build_market_unemployment_lags(monthly: DataFrame, longest: int = LONGEST_LAG) -> DataFrame:
    """Correlation of a month's market return with the unemployment change 0 to ``longest`` months later.

    Every lag has a row. The correlation is NULL with fewer than two months, or where either side
    is constant.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lag_months")
    market = monthly.filter("market_return IS NOT NULL").select("month_start", "market_return", lags)
    later = market.select("lag_months", "market_return", F.expr("add_months(month_start, lag_months)").alias("month_start"))
    changes = monthly.filter("unemployment_change IS NOT NULL").select("month_start", "unemployment_change")
    x, y = "market_return", "unemployment_change"
    found = later.join(changes, "month_start").groupBy("lag_months").agg(
        F.count("*").alias("n_months"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varies"),
        safe_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("_correlation"),
    )
    every_lag = monthly.sparkSession.range(1).select(lags)
    return every_lag.join(found, "lag_months", "left").select(
        "lag_months",
        F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"),
        F.when(F.col("_varies"), F.col("_correlation")).alias("correlation"),
    )


def build_stock_fact_company_history(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact row with the company attributes valid on its day.

    A version holds from ``valid_from`` up to the day before ``valid_to``, so at most one meets a
    row. Days before a ticker's first version have NULL attributes.
    """
    versions = history.select(F.col("symbol").alias("_symbol"), "valid_to", *VERSIONED)
    valid = (F.col("symbol") == F.col("_symbol")) & (F.col("valid_from") <= F.col("date")) & (F.col("valid_to") > F.col("date"))
    return fact.join(versions, valid, "left").select("symbol", "date", "closing_price", "volume", *VERSIONED)


def build_state_company_exposure(
    companies: DataFrame, region_codes: DataFrame, labor: DataFrame, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Companies with the unemployment rate of their headquarters state on ``report_date``.

    The company's region code leads to the state's labour code. Companies abroad, or with an
    unknown code, drop out, and rows equal in every column appear once.
    """
    rates = labor.filter(F.col("report_date") == F.lit(report_date).cast("date")).select(
        "fips_code", "state_area", round_half_up(F.col("unemployment_rate"), 2, "decimal(5,2)").alias("unemployment_rate")
    )
    states = region_codes.select(F.col("region_code").alias("state"), F.col("state_fips").alias("fips_code")).distinct()
    firms = companies.select("symbol", "state", "sector", "market_cap")
    columns = ("symbol", "state", "sector", "market_cap", "fips_code", "state_area", "unemployment_rate")
    return firms.join(states, "state").join(rates.distinct(), "fips_code").select(*columns).distinct()


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def return_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk level of each ticker by close-to-close returns and by daily moves."""
    inputs = Inputs(spark, source_dir)
    return build_return_risk_scores(inputs.prices_with("open", "close"), inputs.companies)


def market_unemployment_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of the market's monthly return with later unemployment changes.

    The two monthly series are stored as a table.
    """
    inputs = Inputs(spark, source_dir)
    monthly = build_monthly_market_and_labor(build_symbol_daily_returns(inputs.prices_with("close")), inputs.labor)
    store = TableStore.for_job(spark, "market_unemployment_lags")
    return build_market_unemployment_lags(store.write(monthly, "monthly_market_and_labor"))


def stock_fact_company_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the stock fact under the company attributes of its time, partitioned by year."""
    inputs = Inputs(spark, source_dir)
    fact = fact_rows(inputs.prices_with("open", "close", "volume"), inputs.companies)
    history = build_company_scd2_history(inputs.companies, inputs.updates)
    store = TableStore.for_job(spark, "stock_fact_company_history")
    return store.write(build_stock_fact_company_history(fact, history), "stock_fact_company_history", FACT_PARTITIONING)


def state_company_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unemployment rate of each company's headquarters state on the report date."""
    inputs = Inputs(spark, source_dir)
    return build_state_company_exposure(inputs.companies, inputs.region_codes, inputs.labor)
