"""Companies and their share prices beside the unemployment of the state they lie in.

A company's region code leads to its state's labour code. Labour statistics are revised and sent
again, so the rate of a state and date is the mean of the different values reported for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions import round_half_up
from marketmart.operators import asof_join
from marketmart.plans.facts import FACT_PARTITIONING, build_symbol_daily_returns, fact_rows
from marketmart.plans.inputs import Inputs
from marketmart.store import TableStore, materialize


def company_states(companies: DataFrame, region_codes: DataFrame) -> DataFrame:
    """symbol and state_fips of every company; NULL for those abroad or with an unknown code."""
    codes = region_codes.groupBy(F.col("region_code").alias("state")).agg(F.min("state_fips").alias("state_fips"))
    return companies.select("symbol", "state").join(codes, "state", "left").select("symbol", "state_fips")


def reported_rates(labor: DataFrame, date) -> DataFrame:
    """The mean of the distinct rates reported per area and ``date``, an expression of report_date."""
    known = labor.filter("report_date IS NOT NULL AND unemployment_rate IS NOT NULL AND NOT isnan(unemployment_rate)")
    distinct = known.select(F.col("fips_code").alias("state_fips"), date.alias("rate_date"), "unemployment_rate").distinct()
    return distinct.groupBy("state_fips", "rate_date").agg(F.avg("unemployment_rate").alias("unemployment_rate"))


def build_fact_unemployment_asof(fact: DataFrame, states: DataFrame, labor: DataFrame) -> DataFrame:
    """Every fact row with the rate of its company's state that was known on the day.

    That is the latest one reported for a date on or before the day, however old. ``fact`` is read
    twice.
    """
    rates = reported_rates(labor, F.col("report_date"))
    rates = rates.withColumn("unemployment_rate", round_half_up(F.col("unemployment_rate"), 2, "decimal(5,2)"))
    placed = fact.select("symbol", "date", "closing_price", "price_change_pct", "volume").join(states, "symbol", "left")
    return asof_join(placed, rates, "state_fips", "date", "rate_date", ["unemployment_rate"])


def build_state_market_panel(returns: DataFrame, states: DataFrame, labor: DataFrame) -> DataFrame:
    """Per state and month, the mean return of its companies' shares beside its unemployment rate.

    ``next_year_change`` is the rate twelve months later minus this one. Returns are first summed by
    ticker and month, so the join to states sees no single days.
    """
    by_symbol = (
        returns.filter("daily_return IS NOT NULL")
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.sum("daily_return").alias("total"), F.count("*").alias("days"))
    )
    market = (
        by_symbol.join(states.filter("state_fips IS NOT NULL"), "symbol")
        .groupBy("state_fips", "month_start")
        .agg(F.count("*").alias("companies"), (F.sum("total") / F.sum("days")).alias("state_return"))
    )
    rates = reported_rates(labor, F.trunc("report_date", "month")).withColumnRenamed("rate_date", "month_start")
    later = rates.select("state_fips", F.add_months("month_start", -12).alias("month_start"), F.col("unemployment_rate").alias("_later"))
    keys = ["state_fips", "month_start"]
    change = (F.col("_later") - F.col("unemployment_rate")).alias("next_year_change")
    return market.join(rates, keys, "left").join(later, keys, "left").select(*keys, "companies", "state_return", "unemployment_rate", change)


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def fact_unemployment_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the stock fact with the unemployment rate known on each day, by year."""
    inputs = Inputs(spark, source_dir)
    fact = materialize(fact_rows(inputs.prices_with("open", "close", "volume"), inputs.companies).drop("long_name"))
    states = company_states(inputs.companies, inputs.region_codes)
    store = TableStore.for_job(spark, "fact_unemployment_asof")
    return store.write(build_fact_unemployment_asof(fact, states, inputs.labor), "stock_fact_unemployment", FACT_PARTITIONING)


def state_market_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the monthly panel of share returns and unemployment per state."""
    inputs = Inputs(spark, source_dir)
    returns = build_symbol_daily_returns(inputs.prices_with("close"))
    panel = build_state_market_panel(returns, company_states(inputs.companies, inputs.region_codes), inputs.labor)
    return TableStore.for_job(spark, "state_market_panel").write(panel, "state_market_panel")
