"""Company dimension and the sector -> industry -> company hierarchy.

Sectors and industries are derived from the profiles; companies are linked to an industry by
name in two passes (exact, then trimmed and upper-cased), with audits of the links in between.
All tables here are company-grain, so every join is small; adaptive execution broadcasts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions import normalized_name, title_case
from marketmart.operators import assign_keys, insert_missing, update_from
from marketmart.plans.inputs import Inputs
from marketmart.store import TableStore

COMPANY_DIM_COLUMNS = [
    "company_id",
    "industry_id",
    "symbol",
    "short_name",
    "long_name",
    "sector",
    "industry",
    "exchange",
    "headquarters",
    "full_time_employees",
    "business_summary",
]


# ----------------------------------------------------------------------------------------------
# Builders


def build_company_dim(companies: DataFrame) -> DataFrame:
    """One row per ticker, numbered by symbol; the city becomes ``headquarters``; no industry yet."""
    rows = companies.select(
        F.lit(None).cast("long").alias("industry_id"),
        "symbol",
        "short_name",
        "long_name",
        "sector",
        "industry",
        "exchange",
        F.col("city").alias("headquarters"),
        "full_time_employees",
        "business_summary",
    )
    return assign_keys(rows, "company_id", ["symbol"], materialize_input=False).select(*COMPANY_DIM_COLUMNS)


def build_clean_company_names(company_dim: DataFrame) -> DataFrame:
    """Short and long names trimmed and title-cased; tickers and all else untouched."""
    return company_dim.withColumns(
        {"short_name": title_case(F.col("short_name")), "long_name": title_case(F.col("long_name"))}
    )


def build_sector_dim(companies: DataFrame) -> DataFrame:
    """Distinct non-NULL sector names, numbered in name order."""
    names = companies.select(F.col("sector").alias("sector_name")).filter("sector_name IS NOT NULL").distinct()
    return assign_keys(names, "sector_id", ["sector_name"], materialize_input=False).select(
        "sector_id", "sector_name", F.lit(None).cast("string").alias("sector_description")
    )


def _industry_sectors(rows: DataFrame, sector_dim: DataFrame) -> DataFrame:
    """``(industry_name, sector_id)``: the lowest sector key an industry text appears under."""
    return (
        rows.filter(F.col("sector").isNotNull() & F.col("industry").isNotNull())
        .join(sector_dim.select(F.col("sector_name").alias("sector"), "sector_id"), "sector")
        .groupBy(F.col("industry").alias("industry_name"))
        .agg(F.min("sector_id").alias("sector_id"))
    )


def build_industry_dim(companies: DataFrame, sector_dim: DataFrame) -> DataFrame:
    """Distinct industry texts (exact), numbered in name order, each with its lowest sector key."""
    return assign_keys(
        _industry_sectors(companies, sector_dim), "industry_id", ["industry_name"], materialize_input=False
    ).select(
        "industry_id", "industry_name", "sector_id"
    )


def _link(company_dim: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Set ``industry_id`` to the smallest candidate of the company's ``key``; keep it otherwise."""
    best = candidates.groupBy(key).agg(F.min("industry_id").alias("industry_id"))
    keyed = company_dim.withColumn(key, F.col("long_name") if key == "long_name" else normalized_name(F.col("long_name")))
    linked = update_from(keyed, best, key, {"industry_id": "industry_id"})
    return linked.select(*COMPANY_DIM_COLUMNS)


def build_link_industries_exact(company_dim: DataFrame, companies: DataFrame, industry_dim: DataFrame) -> DataFrame:
    """Link by the exact long name and exact industry name of the profiles."""
    candidates = companies.select("long_name", "industry").join(
        industry_dim.select(F.col("industry_name").alias("industry"), "industry_id"), "industry"
    )
    return _link(company_dim, candidates.filter(F.col("long_name").isNotNull()), "long_name")


def build_link_industries_normalized(
    company_dim: DataFrame, companies: DataFrame, industry_dim: DataFrame
) -> DataFrame:
    """Relink comparing trimmed, upper-cased long names and industry names; overwrites links."""
    profiles = companies.select(
        normalized_name(F.col("long_name")).alias("_norm_long"),
        normalized_name(F.col("industry")).alias("_norm_industry"),
    )
    industries = industry_dim.select(normalized_name(F.col("industry_name")).alias("_norm_industry"), "industry_id")
    candidates = profiles.join(industries, "_norm_industry").filter(F.col("_norm_long").isNotNull())
    return _link(company_dim, candidates, "_norm_long")


def build_linked_company_sample(linked: DataFrame, industry_dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` linked companies with the smallest keys, with their industry name."""
    return (
        linked.filter(F.col("industry_id").isNotNull())
        .join(industry_dim.select("industry_id", "industry_name"), "industry_id")
        .select("company_id", "long_name", "industry_name", "industry_id")
        .orderBy("company_id")
        .limit(n)
    )


def build_linked_company_count(linked: DataFrame) -> DataFrame:
    return linked.agg(F.count("industry_id").alias("linked_companies"))


def build_unlinked_companies(linked: DataFrame) -> DataFrame:
    return linked.filter(F.col("industry_id").isNull()).select("company_id", "long_name")


def build_unmatched_industries(companies: DataFrame, industry_dim: DataFrame) -> DataFrame:
    """Distinct profile industries with no exactly equal dimension name; NULL included."""
    return (
        companies.select("industry")
        .join(industry_dim.select(F.col("industry_name").alias("industry")), "industry", "left_anti")
        .distinct()
    )


def build_sector_industry_headcount(linked: DataFrame, industry_dim: DataFrame, sector_dim: DataFrame) -> DataFrame:
    """Linked companies and their mean headcount per sector and industry, sorted by both."""
    return (
        linked.join(industry_dim, "industry_id")
        .join(sector_dim.select("sector_id", "sector_name"), "sector_id")
        .groupBy("sector_name", "industry_name")
        .agg(
            F.count(F.lit(1)).alias("number_of_companies"),
            F.avg("full_time_employees").alias("average_employees"),
        )
        .orderBy(F.col("sector_name").asc_nulls_last(), F.col("industry_name").asc_nulls_last())
    )


def build_hierarchy(companies: DataFrame) -> dict[str, DataFrame]:
    """Every hierarchy table, wired in dependency order."""
    sector_dim = build_sector_dim(companies)
    industry_dim = build_industry_dim(companies, sector_dim)
    company_dim = build_company_dim(companies)
    cleaned = build_clean_company_names(company_dim)
    linked_exact = build_link_industries_exact(cleaned, companies, industry_dim)
    linked = build_link_industries_normalized(linked_exact, companies, industry_dim)
    return {
        "sector_dim": sector_dim,
        "industry_dim": industry_dim,
        "company_dim": company_dim,
        "clean_company_names": cleaned,
        "link_industries_exact": linked_exact,
        "link_industries_normalized": linked,
    }


def build_incremental_hierarchy(sector_dim: DataFrame, industry_dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Append sectors and industries first seen in attribute changes; stored rows never change.

    New names get keys after the stored maximum, in name order. A rerun with the same updates
    finds every name stored and adds nothing.
    """
    sector_max = sector_dim.agg(F.max("sector_id")).first()[0] or 0
    new_sectors = (
        updates.select(F.col("sector").alias("sector_name"))
        .filter("sector_name IS NOT NULL")
        .distinct()
        .join(sector_dim.select("sector_name"), "sector_name", "left_anti")
    )
    new_sectors = assign_keys(new_sectors, "sector_id", ["sector_name"], start=sector_max + 1).withColumn(
        "sector_description", F.lit(None).cast("string")
    )
    sectors = insert_missing(sector_dim, new_sectors.select(*sector_dim.columns), "sector_name")
    industry_max = industry_dim.agg(F.max("industry_id")).first()[0] or 0
    new_industries = _industry_sectors(updates, sectors).join(
        industry_dim.select("industry_name"), "industry_name", "left_anti"
    )
    new_industries = assign_keys(new_industries, "industry_id", ["industry_name"], start=industry_max + 1)
    industries = insert_missing(industry_dim, new_industries.select(*industry_dim.columns), "industry_name")
    return sectors.select(
        F.lit("sector").alias("kind"),
        F.col("sector_id").alias("id"),
        F.col("sector_name").alias("name"),
        F.lit(None).cast("long").alias("sector_id"),
    ).unionByName(
        industries.select(
            F.lit("industry").alias("kind"),
            F.col("industry_id").alias("id"),
            F.col("industry_name").alias("name"),
            "sector_id",
        )
    )


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def company_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company dimension: one row per ticker, keyed by symbol order, industry link empty."""
    return build_company_dim(Inputs(spark, source_dir).companies)


def clean_company_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company dimension with trimmed, title-cased names."""
    return build_hierarchy(Inputs(spark, source_dir).companies)["clean_company_names"]


def sector_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector dimension derived from the profiles."""
    return build_sector_dim(Inputs(spark, source_dir).companies)


def industry_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry dimension with each industry's sector key."""
    companies = Inputs(spark, source_dir).companies
    return build_industry_dim(companies, build_sector_dim(companies))


def link_industries_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies after the exact-name linking pass."""
    return build_hierarchy(Inputs(spark, source_dir).companies)["link_industries_exact"]


def link_industries_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies after the normalised-name linking pass."""
    return build_hierarchy(Inputs(spark, source_dir).companies)["link_industries_normalized"]


def linked_company_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: ten companies linked by the exact pass, with their industry."""
    h = build_hierarchy(Inputs(spark, source_dir).companies)
    return build_linked_company_sample(h["link_industries_exact"], h["industry_dim"])


def linked_company_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: number of companies linked by the exact pass."""
    return build_linked_company_count(build_hierarchy(Inputs(spark, source_dir).companies)["link_industries_exact"])


def unlinked_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: companies the exact pass left without an industry."""
    return build_unlinked_companies(build_hierarchy(Inputs(spark, source_dir).companies)["link_industries_exact"])


def unmatched_industries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: profile industries missing from the industry dimension."""
    companies = Inputs(spark, source_dir).companies
    return build_unmatched_industries(companies, build_industry_dim(companies, build_sector_dim(companies)))


def sector_industry_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked companies and mean headcount per sector and industry."""
    h = build_hierarchy(Inputs(spark, source_dir).companies)
    return build_sector_industry_headcount(h["link_industries_normalized"], h["industry_dim"], h["sector_dim"])


def industry_hierarchy_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the hierarchy and its link audits; return the headcount report.

    Writes sector_dim, industry_dim, the exactly linked companies, the four audits and the
    finally linked company_dim. The report is computed from the stored tables.
    """
    companies = Inputs(spark, source_dir).companies
    store = TableStore.for_job(spark, "industry_hierarchy_build")
    sectors = store.write(build_sector_dim(companies), "sector_dim")
    industries = store.write(build_industry_dim(companies, sectors), "industry_dim")
    cleaned = build_clean_company_names(build_company_dim(companies))
    exact = store.write(build_link_industries_exact(cleaned, companies, industries), "company_dim_exact_links")
    store.write(build_linked_company_sample(exact, industries), "audit_linked_company_sample")
    store.write(build_linked_company_count(exact), "audit_linked_company_count")
    store.write(build_unlinked_companies(exact), "audit_unlinked_companies")
    store.write(build_unmatched_industries(companies, industries), "audit_unmatched_industries")
    linked = store.write(build_link_industries_normalized(exact, companies, industries), "company_dim")
    return build_sector_industry_headcount(linked, industries, sectors)


def incremental_hierarchy_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored hierarchy after loading the sectors and industries of attribute changes."""
    inputs = Inputs(spark, source_dir)
    sectors = build_sector_dim(inputs.companies)
    industries = build_industry_dim(inputs.companies, sectors)
    return build_incremental_hierarchy(sectors, industries, inputs.updates)
