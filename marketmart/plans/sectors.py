"""Sector and exchange dimensions and the company-grain reports over the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.operators import assign_keys, insert_missing
from marketmart.operators.quantiles import exact_median
from marketmart.plans.inputs import Inputs

# Fixed texts and tiers of the economic sector dimension.
REGULATORS = {
    "Technology": "Federal Communications Commission (FCC)",
    "Healthcare": "Food and Drug Administration (FDA)",
}
DEFAULT_REGULATOR = "Generic Regulatory Body"
ECONOMIC_IMPACT = "High volume transactions and major market player"
EMPLOYMENT_IMPACT = "Significant employment provider in various regions"
HIGH_IMPACT_CAP = 1e12  # mean cap above this: High Impact
MEDIUM_IMPACT_CAP = 1e11  # mean cap from this to HIGH_IMPACT_CAP inclusive: Medium Impact

# Placeholder attributes of the exchange dimension.
EXCHANGE_DEFAULTS = {
    "exchange_location": "NewYork",
    "established_year": 1993,
    "exchange_ceo": "Unknown CEO",
    "listed_companies": 1,
    "website_url": "http://www.example.com",
    "exchange_description": "No Description Available",
}


def build_sector_stats(companies: DataFrame) -> DataFrame:
    """Mean headcount and exact median market cap per sector (NULL sector is one group).

    The median comes from :func:`marketmart.operators.quantiles.exact_median`, which ranks only a
    narrow bracket around the middle, so a sector holding most companies is never gathered in
    one task.
    """
    means = companies.groupBy("sector").agg(F.avg("full_time_employees").alias("avg_employees"))
    medians = exact_median(companies, ["sector"], "market_cap").withColumnRenamed("median", "median_market_cap")
    return means.join(medians, means["sector"].eqNullSafe(medians["sector"]), "left").select(
        means["sector"], "avg_employees", "median_market_cap"
    )


def build_approx_sector_median_market_cap(companies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """A market cap of rank within 1% of the median per sector, from a mergeable sketch.

    ``percentile_approx`` guarantees a rank error of at most ``n / accuracy``, far inside the
    ``[0.49 n, 0.51 n]`` window, and its summaries merge map-side, so no group is sorted whole.
    """
    return (
        companies.filter(F.col("market_cap").isNotNull())
        .groupBy("sector")
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.percentile_approx("market_cap", 0.5, accuracy).cast("long").alias("approx_median_market_cap"),
        )
    )


def build_sector_top_companies(companies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest companies per sector by cap (NULL caps last, ties by symbol).

    The filter on the row number lets Spark cut each sector to ``n`` rows before the shuffle.
    """
    w = Window.partitionBy("sector").orderBy(F.col("market_cap").desc_nulls_last(), F.col("symbol").asc())
    return (
        companies.filter(F.col("sector").isNotNull())
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= n)
        .select("sector", "rn", "symbol", "short_name", "market_cap", "ebitda")
    )


def _regulator(sector):
    expr = F.lit(DEFAULT_REGULATOR)
    for name, body in reversed(REGULATORS.items()):
        expr = F.when(sector == name, body).otherwise(expr)
    return expr


def build_sector_leader_summary(top: DataFrame) -> DataFrame:
    """One row per sector over its top companies only."""
    ordered_names = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "short_name"))), lambda x: x["short_name"]), ", "
    )
    agg = top.groupBy(F.col("sector").alias("sector_name")).agg(
        F.when(F.count("short_name") > 0, ordered_names).alias("key_companies"),
        F.avg(F.col("market_cap").cast("double")).alias("average_market_cap"),
        F.avg(F.col("ebitda").cast("double")).alias("average_ebitda"),
        F.count(F.lit(1)).alias("companies_in_sector"),
        F.min("symbol").alias("_min_symbol"),
    )
    sector = F.col("sector_name")
    return agg.select(
        "sector_name",
        "key_companies",
        "average_market_cap",
        "average_ebitda",
        "companies_in_sector",
        F.concat(F.lit("SC-"), F.substring(sector, 1, 3), F.lit("-"), F.col("_min_symbol")).alias("sector_code"),
        F.concat(F.lit("Primary industries for "), sector).alias("primary_industries"),
        _regulator(sector).alias("regulatory_body"),
        F.lit(ECONOMIC_IMPACT).alias("economic_impact"),
        F.lit(EMPLOYMENT_IMPACT).alias("employment_impact"),
    )


def build_economic_sector_dim(summary: DataFrame) -> DataFrame:
    """The leader summary as a keyed dimension with a description and an impact tier."""
    cap = F.col("average_market_cap")
    impact = (
        F.when(cap > HIGH_IMPACT_CAP, "High Impact")
        .when(cap.between(MEDIUM_IMPACT_CAP, HIGH_IMPACT_CAP), "Medium Impact")
        .otherwise("Low Impact")
    )
    keyed = assign_keys(summary.drop("companies_in_sector"), "sector_id", ["sector_name"], materialize_input=False)
    return keyed.select(
        "sector_id",
        "sector_name",
        F.concat(F.lit("Description of "), F.col("sector_name")).alias("sector_description"),
        "sector_code",
        impact.alias("sector_impact"),
        "primary_industries",
        "regulatory_body",
        "economic_impact",
        "key_companies",
        "average_market_cap",
        "average_ebitda",
        "employment_impact",
    )


EXCHANGE_DIM_COLUMNS = [
    "exchange_id",
    "exchange_name",
    "exchange_code",
    "exchange_location",
    "established_year",
    "exchange_ceo",
    "market_cap",
    "listed_companies",
    "website_url",
    "exchange_description",
]


def build_exchange_dim(companies: DataFrame, existing: DataFrame | None = None, defaults=None) -> DataFrame:
    """One row per exchange code with its largest listed cap and placeholder attributes.

    With ``existing``, only exchanges not yet stored are added (keys continue after the stored
    maximum), so loading the same profiles again adds and changes nothing.
    """
    values = {**EXCHANGE_DEFAULTS, **(defaults or {})}
    exchanges = (
        companies.filter(F.col("exchange").isNotNull())
        .groupBy(F.col("exchange").alias("exchange_name"))
        .agg(F.max("market_cap").alias("market_cap"))
    )
    start = 1
    if existing is not None:
        exchanges = exchanges.join(existing.select("exchange_name"), "exchange_name", "left_anti")
        start = (existing.agg(F.max("exchange_id")).first()[0] or 0) + 1
    rows = assign_keys(exchanges, "exchange_id", ["exchange_name"], start=start, materialize_input=False).select(
        "exchange_id",
        "exchange_name",
        F.concat(F.substring("exchange_name", 1, 3), F.lit("_Code")).alias("exchange_code"),
        F.lit(values["exchange_location"]).alias("exchange_location"),
        F.lit(values["established_year"]).cast("int").alias("established_year"),
        F.lit(values["exchange_ceo"]).alias("exchange_ceo"),
        F.col("market_cap").cast("long").alias("market_cap"),
        F.lit(values["listed_companies"]).cast("int").alias("listed_companies"),
        F.lit(values["website_url"]).alias("website_url"),
        F.lit(values["exchange_description"]).alias("exchange_description"),
    )
    if existing is None:
        return rows
    return insert_missing(existing.select(*EXCHANGE_DIM_COLUMNS), rows, "exchange_name")


def _flag_extremes(per_group: DataFrame, value: str) -> DataFrame:
    """Flag rows equal to the largest / smallest non-NULL value of a small per-group result."""
    everything = Window.partitionBy()
    return per_group.withColumns(
        {
            "is_highest": F.coalesce(F.col(value) == F.max(value).over(everything), F.lit(False)),
            "is_lowest": F.coalesce(F.col(value) == F.min(value).over(everything), F.lit(False)),
        }
    )


def build_sector_market_cap_extremes(companies: DataFrame) -> DataFrame:
    """Total cap per non-NULL sector, flagging the highest and lowest totals (ties all flagged).

    The flags use a window over the per-sector result, one row per sector.
    """
    totals = (
        companies.filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.sum("market_cap").cast("long").alias("total_market_cap"))
    )
    return _flag_extremes(totals, "total_market_cap")


def build_top_revenue_growth(companies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with the highest non-NULL growth, ties broken by symbol."""
    order = [F.col("revenue_growth").desc(), F.col("symbol").asc()]
    top = companies.filter(F.col("revenue_growth").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "symbol",
        "short_name",
        "revenue_growth",
    )


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def sector_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean headcount and exact median market cap per sector."""
    return build_sector_stats(Inputs(spark, source_dir).companies)


def approx_sector_median_market_cap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median market cap per sector with a bounded rank error."""
    return build_approx_sector_median_market_cap(Inputs(spark, source_dir).companies)


def sector_top_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest companies of each sector."""
    return build_sector_top_companies(Inputs(spark, source_dir).companies)


def sector_leader_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sector summary of its five largest companies."""
    return build_sector_leader_summary(build_sector_top_companies(Inputs(spark, source_dir).companies))


def economic_sector_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economic sector dimension with impact tiers."""
    top = build_sector_top_companies(Inputs(spark, source_dir).companies)
    return build_economic_sector_dim(build_sector_leader_summary(top))


def exchange_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exchange dimension."""
    return build_exchange_dim(Inputs(spark, source_dir).companies)


def sector_market_cap_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total market cap per sector with the highest and lowest flagged."""
    return build_sector_market_cap_extremes(Inputs(spark, source_dir).companies)


def top_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten companies with the highest revenue growth."""
    return build_top_revenue_growth(Inputs(spark, source_dir).companies)
