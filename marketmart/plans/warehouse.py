"""The whole warehouse: every table built in dependency order, stored, and audited.

Tables are written as they are built and later steps read the stored copies, so each upstream
result is computed once and a lost executor never forces a rebuild from the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators import check_constraints, check_foreign_keys
from marketmart.plans import events, facts, hierarchy, labor, sectors
from marketmart.plans.inputs import Inputs
from marketmart.store import TableStore

WAREHOUSE_TABLES = [
    "company_dim",
    "time_dim",
    "location_dim",
    "state_labor_dim",
    "economic_sector_dim",
    "exchange_dim",
    "price_event_dim",
    "risk_factor_dim",
    "sector_dim",
    "industry_dim",
    "stock_performance_fact",
    "company_unemployment_fact",
]

#: Tables built from the price feed.
PRICE_TABLES = {"price_event_dim", "risk_factor_dim", "stock_performance_fact"}

# Declared constraints of the warehouse tables: primary key, unique columns, NOT NULL columns and
# text lengths (VARCHAR limits).
CONSTRAINTS = {
    "company_dim": {"primary_key": "company_id"},
    "time_dim": {
        "primary_key": "time_id",
        "not_null": [
            "date", "year", "month", "day", "quarter", "week_of_year", "day_of_week",
            "month_name", "day_name", "is_weekend",
        ],
    },
    "location_dim": {
        "primary_key": "location_id",
        "max_length": {"fips_code": 10, "state_area": 255, "country": 255},
    },
    "state_labor_dim": {"primary_key": "state_id", "max_length": {"state_name": 255}},
    "economic_sector_dim": {
        "primary_key": "sector_id",
        "unique": ["sector_name", "sector_code"],
        "not_null": ["sector_name"],
        "max_length": {"sector_name": 255, "sector_code": 100, "sector_impact": 255, "regulatory_body": 255},
    },
    "exchange_dim": {
        "primary_key": "exchange_id",
        "unique": ["exchange_name", "exchange_code"],
        "not_null": ["exchange_name"],
        "max_length": {
            "exchange_name": 255, "exchange_code": 100, "exchange_location": 255,
            "exchange_ceo": 255, "website_url": 255,
        },
    },
    "price_event_dim": {
        "primary_key": "event_id",
        "max_length": {"event_name": 255, "event_type": 255, "impact": 255},
    },
    "risk_factor_dim": {
        "primary_key": "risk_id",
        "not_null": ["risk_type"],
        "max_length": {"symbol": 50, "risk_type": 255, "risk_level": 255, "related_sector": 255},
    },
    "sector_dim": {
        "primary_key": "sector_id",
        "unique": ["sector_name"],
        "not_null": ["sector_name"],
        "max_length": {"sector_name": 255},
    },
    "industry_dim": {
        "primary_key": "industry_id",
        "unique": ["industry_name"],
        "not_null": ["industry_name"],
        "max_length": {"industry_name": 255},
    },
    "stock_performance_fact": {"primary_key": "fact_id"},
    "company_unemployment_fact": {"primary_key": "fact_id", "max_length": {"sector": 255}},
}

# (name, child table, child column, child key, parent table, parent column)
FOREIGN_KEYS = [
    ("company_dim.industry_id", "company_dim", "industry_id", "company_id", "industry_dim", "industry_id"),
    ("industry_dim.sector_id", "industry_dim", "sector_id", "industry_id", "sector_dim", "sector_id"),
    ("company_unemployment_fact.company_id", "company_unemployment_fact", "company_id", "fact_id",
     "company_dim", "company_id"),
    ("company_unemployment_fact.state_id", "company_unemployment_fact", "state_id", "fact_id",
     "location_dim", "location_id"),
]


def build_warehouse_tables(
    inputs: Inputs, store: TableStore | None = None, parallelism: int = 4, tables: Sequence[str] = WAREHOUSE_TABLES
) -> dict[str, DataFrame]:
    """The warehouse tables, all twelve by default, wired in dependency order.

    ``tables`` must include the warehouse tables that its members are built from.

    With a ``store`` every table is written when built and the stored copy feeds later steps.
    Tables of one dependency level do not depend on each other; their writes are submitted
    together from up to ``parallelism`` threads, so small dimension jobs share the cluster instead
    of queueing behind each other.
    """
    spark = inputs.spark
    companies = inputs.companies
    labor_rows = inputs.labor
    out: dict[str, DataFrame] = {}

    def keep(name: str, make, partition_by=None) -> DataFrame:
        df = make()
        return store.write(df, name, partition_by) if store is not None else df

    needed = {*tables, "current_prices"} if PRICE_TABLES.intersection(tables) else set(tables)

    def level(tasks) -> None:
        tasks = [task for task in tasks if task[0] in needed]
        if store is None or parallelism <= 1 or len(tasks) <= 1:
            for name, make, partition_by in tasks:
                out[name] = keep(name, make, partition_by)
            return
        with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
            futures = {name: pool.submit(keep, name, make, part) for name, make, part in tasks}
            for name, future in futures.items():
                out[name] = future.result()

    def economic_sectors():
        top = sectors.build_sector_top_companies(companies)
        return sectors.build_economic_sector_dim(sectors.build_sector_leader_summary(top))

    level(
        [
            ("sector_dim", lambda: hierarchy.build_sector_dim(companies), None),
            ("time_dim", lambda: facts.build_time_dim(spark), None),
            ("location_dim", lambda: labor.build_location_dim(labor_rows), None),
            ("state_labor_dim", lambda: labor.build_state_labor_averages(labor_rows), None),
            ("economic_sector_dim", economic_sectors, None),
            ("exchange_dim", lambda: sectors.build_exchange_dim(companies), None),
            # Only what the price tables use, and as it comes: each of them reads all days.
            ("current_prices", lambda: inputs.prices_with("open", "close", "volume").drop("ingested_at"), None),
        ]
    )
    prices = out.pop("current_prices", None)
    level(
        [
            ("industry_dim", lambda: hierarchy.build_industry_dim(companies, out["sector_dim"]), None),
            ("price_event_dim", lambda: events.build_price_event_dim(prices, materialize_input=store is None), None),
            ("risk_factor_dim", lambda: events.build_risk_factor_dim(prices, companies), None),
            (
                "stock_performance_fact",
                lambda: facts.build_full_price_fact(prices, companies, materialize_input=store is None, store=store),
                facts.FACT_PARTITIONING,
            ),
        ]
    )

    def linked_companies():
        cleaned = hierarchy.build_clean_company_names(hierarchy.build_company_dim(companies))
        exact = hierarchy.build_link_industries_exact(cleaned, companies, out["industry_dim"])
        return hierarchy.build_link_industries_normalized(exact, companies, out["industry_dim"])

    level([("company_dim", linked_companies, None)])

    def unemployment_fact():
        company_keys = out["company_dim"].select("symbol", "company_id")
        fact = labor.build_company_unemployment_fact(companies, company_keys, out["location_dim"])
        return labor.build_add_revenue_growth(fact, companies, company_keys)

    level([("company_unemployment_fact", unemployment_fact, None)])
    return {name: out[name] for name in tables}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, computed by Spark as one union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def build_constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared constraint across the warehouse."""
    parts = [check_constraints(tables[name], name, **spec) for name, spec in CONSTRAINTS.items()]
    return reduce(DataFrame.unionByName, parts)


def build_foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row, for the four references."""
    parts = [
        check_foreign_keys(tables[child], tables[parent], column, parent_column, key, name)
        for name, child, column, key, parent, parent_column in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store every warehouse table; one row per table with its row count."""
    store = TableStore.for_job(spark, "build_warehouse")
    return table_counts(build_warehouse_tables(Inputs(spark, source_dir), store))


def warehouse_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key, unique, not-null and length violations across the stored warehouse."""
    store = TableStore.for_job(spark, "warehouse_constraint_audit")
    return build_constraint_audit(build_warehouse_tables(Inputs(spark, source_dir), store))


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse rows whose foreign key points at no parent row."""
    store = TableStore.for_job(spark, "foreign_key_orphans")
    linked = ["sector_dim", "industry_dim", "location_dim", "company_dim", "company_unemployment_fact"]
    return build_foreign_key_orphans(build_warehouse_tables(Inputs(spark, source_dir), store, tables=linked))
