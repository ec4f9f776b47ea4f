"""Labour-market dimensions and the company-unemployment fact.

Companies meet labour statistics through the headquarters city, compared with the state or area
name of the labour rows. Both sides are small next to the price feed, but the labour table grows
with the number of areas, so joins are left to the planner (broadcast when adaptive execution sees
a small side, sort-merge otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions import round_half_up
from marketmart.operators import assign_keys
from marketmart.plans.hierarchy import build_company_dim
from marketmart.plans.inputs import Inputs
from marketmart.plans.sectors import _flag_extremes
from marketmart.store import TableStore

COUNTRY = "United States"
DEFAULT_REPORT_DATE = "1976-01-01"

# Numbering order of labour rows: every raw column, so the location and state dimensions give
# the same key to the same row and ties only occur between identical rows.
_LABOR_ORDER = [
    "fips_code",
    "state_area",
    "report_date",
    "population",
    "labor_force",
    "labor_force_pct",
    "employed",
    "employed_pct",
    "unemployed",
    "unemployment_rate",
]


def _numbered_labor(labor: DataFrame, key: str) -> DataFrame:
    return assign_keys(labor, key, _LABOR_ORDER, materialize_input=False)


def build_location_dim(labor: DataFrame, country: str = COUNTRY) -> DataFrame:
    """One row per labour row, repeats included, with code, area, country, counts, rate, date."""
    return _numbered_labor(labor, "location_id").select(
        "location_id",
        "fips_code",
        "state_area",
        F.lit(country).alias("country"),
        "population",
        "labor_force",
        "unemployment_rate",
        F.col("report_date").alias("date"),
    )


def build_state_labor_dim(labor: DataFrame) -> DataFrame:
    """One row per labour row with labour force, employment, unemployment and rounded rate."""
    return _numbered_labor(labor, "state_id").select(
        "state_id",
        F.col("state_area").alias("state_name"),
        "report_date",
        F.col("labor_force").alias("labor_force_size"),
        F.col("employed").alias("employment_level"),
        F.col("unemployed").alias("unemployment_level"),
        round_half_up(F.col("unemployment_rate"), 2, "decimal(5,2)").alias("unemployment_rate"),
    )


def build_state_labor_averages(labor: DataFrame) -> DataFrame:
    """The state labour dimension plus each state's all-time unweighted means.

    Means come from one aggregation per state joined back on the state name, so the rows are never
    shuffled as a window would. Rows with a NULL state get NULL means.
    """
    means = (
        labor.filter(F.col("state_area").isNotNull())
        .groupBy(F.col("state_area").alias("state_name"))
        .agg(
            F.avg("labor_force").alias("_lf"),
            F.avg("employed").alias("_emp"),
            F.avg("unemployed").alias("_unemp"),
            F.avg("unemployment_rate").alias("_rate"),
        )
    )
    return build_state_labor_dim(labor).join(means, "state_name", "left").select(
        "state_id",
        "state_name",
        "report_date",
        "labor_force_size",
        "employment_level",
        "unemployment_level",
        "unemployment_rate",
        round_half_up(F.col("_lf"), 0, "int").alias("avg_labor_force"),
        round_half_up(F.col("_emp"), 0, "int").alias("avg_employment_level"),
        round_half_up(F.col("_unemp"), 0, "int").alias("avg_unemployment_level"),
        round_half_up(F.col("_rate"), 2, "decimal(5,2)").alias("avg_unemployment_rate"),
    )


FACT_COLUMNS = [
    "fact_id",
    "company_id",
    "state_id",
    "symbol",
    "state_area",
    "fips_code",
    "market_cap",
    "sector",
    "unemployment_rate",
]


def build_company_unemployment_fact(
    companies: DataFrame,
    company_dim: DataFrame,
    location_dim: DataFrame,
    report_date: str = DEFAULT_REPORT_DATE,
    same_month: bool = True,
) -> DataFrame:
    """Companies joined to the labour rows of their headquarters area on ``report_date``.

    With ``same_month=False`` every location row of the area (any date) pairs with each
    report-date row of that area, carrying the report-date rate. NULL cities never match.
    """
    firms = companies.select("symbol", F.col("city").alias("state_area"), "market_cap", "sector").join(
        company_dim.select("symbol", "company_id"), "symbol"
    )
    on_date = location_dim.filter(F.col("date") == F.lit(report_date).cast("date"))
    rate = round_half_up(F.col("unemployment_rate"), 2, "decimal(5,2)").alias("unemployment_rate")
    if same_month:
        rows = firms.join(on_date.select("location_id", "state_area", "fips_code", rate), "state_area")
    else:
        rates = on_date.select("state_area", rate)
        areas = location_dim.select("location_id", "state_area", "fips_code").join(
            rates.select("state_area").distinct(), "state_area", "left_semi"
        )
        rows = firms.join(areas, "state_area").join(rates, "state_area")
    rows = rows.withColumnRenamed("location_id", "state_id")
    return assign_keys(rows, "fact_id", ["company_id", "state_id", "unemployment_rate"]).select(*FACT_COLUMNS)


def build_add_revenue_growth(fact: DataFrame, companies: DataFrame, company_dim: DataFrame) -> DataFrame:
    """The fact plus each company's revenue growth rounded to two decimals (matched by company)."""
    growth = company_dim.select("company_id", "symbol").join(
        companies.select("symbol", round_half_up(F.col("revenue_growth"), 2, "decimal(5,2)").alias("revenue_growth")),
        "symbol",
    )
    return fact.join(growth.select("company_id", "revenue_growth"), "company_id", "left").select(
        *fact.columns, "revenue_growth"
    )


def build_rank_unemployment_exposure(fact: DataFrame) -> DataFrame:
    """Company-area pairs by local rate, then cap, highest first (NULLs first)."""
    return (
        fact.filter(F.col("company_id").isNotNull() & F.col("state_id").isNotNull())
        .select("company_id", "state_id", "symbol", "state_area", "market_cap", "unemployment_rate")
        .orderBy(F.col("unemployment_rate").desc_nulls_first(), F.col("market_cap").desc_nulls_first())
    )


def build_growth_by_unemployment_bucket(fact: DataFrame) -> DataFrame:
    """Mean (already rounded) growth per one-decimal rate bucket, highest mean first."""
    bucket = F.round(F.col("unemployment_rate"), 1).cast("decimal(3,1)")
    return (
        fact.groupBy(bucket.alias("unemployment_rate_bucket"))
        .agg(F.avg(F.col("revenue_growth").cast("decimal(30,12)")).alias("_avg"))
        .select(
            "unemployment_rate_bucket",
            F.round(F.col("_avg"), 2).cast("decimal(10,2)").alias("average_revenue_growth"),
        )
        .orderBy(F.col("average_revenue_growth").desc_nulls_first())
    )


def build_sector_unemployment_extremes(fact: DataFrame) -> DataFrame:
    """Mean local rate per sector over the fact's rows, flagging highest and lowest."""
    means = (
        fact.filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.avg(F.col("unemployment_rate").cast("double")).alias("avg_unemployment_rate"))
    )
    return _flag_extremes(means, "avg_unemployment_rate")


def build_headquarters_match_audit(companies: DataFrame, labor: DataFrame) -> DataFrame:
    """Companies whose city equals no labour area name (NULL cities included)."""
    areas = labor.select(F.col("state_area").alias("city")).filter("city IS NOT NULL").distinct()
    return companies.select("symbol", "city").join(areas, "city", "left_anti").select("symbol", "city")


def build_monthly_volume_vs_unemployment(fact: DataFrame, labor_rows: DataFrame) -> DataFrame:
    """Per month of the stock fact: traded volume beside the mean unemployment rate that month.

    Both sides are aggregated to one row per month before they meet, so the join is between two
    month-grain tables. ``mean_unemployment_rate`` is the unweighted mean of the non-NULL rates of
    the labour rows dated in the month (NULL if none); ``reporting_areas`` counts their distinct
    area names.
    """
    volume = fact.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.sum("volume").cast("long").alias("total_volume"),
        F.count(F.lit(1)).cast("long").alias("ticker_days"),
    )
    rates = (
        labor_rows.filter(F.col("report_date").isNotNull())
        .groupBy(F.trunc("report_date", "month").alias("month_start"))
        .agg(
            F.avg("unemployment_rate").alias("mean_unemployment_rate"),
            F.count_distinct("state_area").cast("long").alias("reporting_areas"),
        )
    )
    return volume.join(rates, "month_start", "left").select(
        "month_start",
        "total_volume",
        "ticker_days",
        "mean_unemployment_rate",
        F.coalesce(F.col("reporting_areas"), F.lit(0)).cast("long").alias("reporting_areas"),
    )


def build_unemployment_tables(inputs: Inputs, report_date: str = DEFAULT_REPORT_DATE, same_month: bool = True):
    company_dim = build_company_dim(inputs.companies)
    location_dim = build_location_dim(inputs.labor)
    fact = build_company_unemployment_fact(inputs.companies, company_dim, location_dim, report_date, same_month)
    return company_dim, location_dim, fact


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension: one row per labour row."""
    return build_location_dim(Inputs(spark, source_dir).labor)


def state_labor_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """State labour-market dimension: one row per labour row."""
    return build_state_labor_dim(Inputs(spark, source_dir).labor)


def state_labor_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """State labour dimension with each state's all-time means."""
    return build_state_labor_averages(Inputs(spark, source_dir).labor)


def company_unemployment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headquarters-area unemployment rate per company on the report date."""
    return build_unemployment_tables(Inputs(spark, source_dir))[2]


def company_unemployment_fact_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Literal variant: every location row of the area with the report-date rate."""
    return build_unemployment_tables(Inputs(spark, source_dir), same_month=False)[2]


def add_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-unemployment fact with revenue growth."""
    inputs = Inputs(spark, source_dir)
    company_dim, _, fact = build_unemployment_tables(inputs)
    return build_add_revenue_growth(fact, inputs.companies, company_dim)


def rank_unemployment_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-area pairs ranked by local unemployment rate, then market cap."""
    return build_rank_unemployment_exposure(add_revenue_growth(spark, source_dir))


def growth_by_unemployment_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean revenue growth per unemployment-rate bucket."""
    return build_growth_by_unemployment_bucket(add_revenue_growth(spark, source_dir))


def sector_unemployment_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean local unemployment rate per sector, highest and lowest flagged."""
    return build_sector_unemployment_extremes(company_unemployment_fact(spark, source_dir))


def headquarters_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies whose headquarters city matches no labour area."""
    inputs = Inputs(spark, source_dir)
    return build_headquarters_match_audit(inputs.companies, inputs.raw_labor)


def unemployment_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the company-unemployment fact with growth, and both of its reports."""
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "unemployment_fact_build")
    company_dim, _, fact = build_unemployment_tables(inputs)
    stored = store.write(build_add_revenue_growth(fact, inputs.companies, company_dim), "company_unemployment_fact")
    store.write(build_rank_unemployment_exposure(stored), "rank_unemployment_exposure")
    store.write(build_growth_by_unemployment_bucket(stored), "growth_by_unemployment_bucket")
    return stored.select(
        "fact_id", "symbol", "state_area", "fips_code", "market_cap", "sector", "unemployment_rate", "revenue_growth"
    )


def monthly_volume_vs_unemployment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly traded volume of the stock fact beside that month's mean unemployment rate."""
    from marketmart.plans.facts import fact_rows

    inputs = Inputs(spark, source_dir)
    fact = fact_rows(inputs.prices_with("open", "close", "volume"), inputs.companies)
    return build_monthly_volume_vs_unemployment(fact, inputs.labor)
