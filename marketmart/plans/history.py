"""Attribute changes of companies and late corrections of price events, as SCD type 1 and 2."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators import assign_keys, known_history, scd1_apply, scd2_apply_changes, scd2_init
from marketmart.operators.scd import OPEN_END
from marketmart.plans.events import build_price_event_dim, impact, is_significant
from marketmart.plans.hierarchy import build_hierarchy
from marketmart.plans.inputs import Inputs
from marketmart import sources
from marketmart.store import TableStore, materialize

# Company attributes the updates carry: dimension column -> update column.
TRACKED = {
    "headquarters": "city",
    "exchange": "exchange",
    "sector": "sector",
    "industry": "industry",
    "full_time_employees": "full_time_employees",
}
# Of several messages, the latest effective date wins, then the latest arrival, then the id.
LATEST_MESSAGE = ["effective_date", "received_at", "update_id"]

EVENT_SCD_COLUMNS = [
    "event_id",
    "event_name",
    "event_date",
    "impact",
    "open_price",
    "close_price",
    "absolute_change",
    "valid_from",
    "valid_to",
    "is_current",
]
EVENT_COMPARED = ["impact", "open_price", "close_price", "absolute_change"]
EVENT_KEY = ["event_name", "event_date"]
EVENT_VERSIONS_FROM = date(2025, 1, 1)
CORRECTION_CUTOFF = datetime(2020, 1, 1, tzinfo=timezone.utc)
BASE_VERSIONS_FROM = date(1998, 1, 1)

COMPANY_HISTORY_COLUMNS = [
    "version_id",
    "symbol",
    "headquarters",
    "exchange",
    "sector",
    "industry",
    "full_time_employees",
    "valid_from",
    "valid_to",
    "is_current",
]


def _as_dimension_changes(updates: DataFrame) -> DataFrame:
    return updates.select(
        "symbol", "effective_date", "received_at", "update_id",
        *[F.col(src).alias(dst) for dst, src in TRACKED.items()],
    )


def build_unknown_symbol_updates(companies: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct change messages whose ticker is not profiled."""
    return (
        updates.join(companies.select("symbol"), "symbol", "left_anti")
        .select("update_id", "symbol", "effective_date", "received_at")
        .dropDuplicates(["update_id"])
    )


def build_company_scd1(company_dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 1: each profiled company takes the attributes of its latest message."""
    changes = _as_dimension_changes(updates)
    return scd1_apply(company_dim, changes, "symbol", {c: c for c in TRACKED}, LATEST_MESSAGE)


def build_company_scd2_history(companies: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 2 history: one version from each profile date, one more per real change."""
    first = companies.select(
        "symbol",
        *[F.col(src).alias(dst) for dst, src in TRACKED.items()],
        F.col("profile_date").alias("valid_from"),
        F.lit(OPEN_END).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    history = assign_keys(first, "version_id", ["symbol"], materialize_input=False).select(*COMPANY_HISTORY_COLUMNS)
    changes = _as_dimension_changes(updates)
    return scd2_apply_changes(
        history,
        changes,
        keys=["symbol"],
        tracked=list(TRACKED),
        change_date="effective_date",
        version_key="version_id",
        prefer=["received_at", "update_id"],
    )


def build_company_bitemporal_history(companies: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of a company's attributes with the time in which it was the known one.

    A profile is known from the start of its date (UTC), and a message from its arrival, but not before
    the profile. What was known at an instant is the type 2 history of the messages received by then.
    """
    profiles = companies.select(
        "symbol", F.col("profile_date").alias("valid_from"), F.timestamp_seconds(F.unix_date("profile_date") * 86400).alias("known_from"),
        *[F.col(src).alias(dst) for dst, src in TRACKED.items()],
    )
    since = profiles.select("symbol", F.col("valid_from").alias("_since"), F.col("known_from").alias("_known"))
    messages = _as_dimension_changes(updates).join(since, "symbol").filter(F.col("effective_date") > F.col("_since"))
    # Of messages that became known together, the last one counts.
    latest = messages.groupBy(
        "symbol", F.col("effective_date").alias("valid_from"), F.greatest("received_at", "_known").alias("known_from")
    ).agg(F.max_by(F.struct(*TRACKED), F.struct("received_at", "update_id")).alias("_values"))
    changes = profiles.unionByName(latest.select("symbol", "valid_from", "known_from", "_values.*"))
    return known_history(changes, "symbol", list(TRACKED))


def build_price_event_scd2_init(events: DataFrame, as_of=EVENT_VERSIONS_FROM, open_end=OPEN_END) -> DataFrame:
    """Every event becomes a current version from ``as_of``."""
    return scd2_init(events, as_of, open_end).select(*EVENT_SCD_COLUMNS)


def build_price_event_scd2_apply(
    raw_prices: DataFrame, cutoff: datetime = CORRECTION_CUTOFF, init_date=BASE_VERSIONS_FROM
) -> DataFrame:
    """Events as known before ``cutoff``, versioned against the events of the whole feed.

    One aggregation per ticker-day yields both its latest record before the cutoff and its latest
    record overall, so the old and the new event of a key sit in one row and no join is needed.
    Per key: equal events keep one current version from ``init_date``; a changed event closes on
    the cutoff date and a new version opens; an event only in the new state opens on the cutoff
    date; one only in the old state closes with no current version. New versions are numbered
    after the old ones.
    """
    cutoff_day = cutoff.astimezone(timezone.utc).date()
    early = F.col("ingested_at") < F.lit(cutoff)
    early_at = F.when(early, F.col("ingested_at"))
    sides = (
        sources.valid_price_records(raw_prices)
        .groupBy(F.col("symbol").alias("event_name"), F.col("trade_date").alias("event_date"))
        .agg(
            F.max_by("open", "ingested_at").alias("open"),
            F.max_by("close", "ingested_at").alias("close"),
            F.max(early_at).alias("_early_at"),
            F.max_by(F.when(early, F.col("open")), early_at).alias("old_open"),
            F.max_by(F.when(early, F.col("close")), early_at).alias("old_close"),
        )
    )
    nan_free = {c: F.when(~F.isnan(c), F.col(c)) for c in ("open", "close", "old_open", "old_close")}
    sides = sides.withColumns(nan_free)
    o, c, oo, oc = F.col("open"), F.col("close"), F.col("old_open"), F.col("old_close")
    sides = sides.select(
        "event_name",
        "event_date",
        (F.col("_early_at").isNotNull() & is_significant(oo, oc)).alias("_old"),
        is_significant(o, c).alias("_new"),
        impact(oo, oc).alias("old_impact"),
        oo.alias("old_open_price"),
        oc.alias("old_close_price"),
        F.abs(oc - oo).alias("old_absolute_change"),
        impact(o, c).alias("new_impact"),
        o.alias("new_open_price"),
        c.alias("new_close_price"),
        F.abs(c - o).alias("new_absolute_change"),
    )
    sides = materialize(sides)
    same = reduce(
        lambda a, b: a & b, [F.col(f"old_{x}").eqNullSafe(F.col(f"new_{x}")) for x in EVENT_COMPARED]
    )
    kept = F.col("_new") & same

    def version(df, side: str, valid_from, valid_to, current):
        return df.select(
            "event_name",
            "event_date",
            *[F.col(f"{side}_{x}").alias(x) for x in EVENT_COMPARED],
            F.lit(valid_from).cast("date").alias("valid_from"),
            valid_to.cast("date").alias("valid_to"),
            current.alias("is_current"),
        )

    old = version(
        sides.filter("_old"),
        "old",
        init_date,
        F.when(kept, F.lit(OPEN_END)).otherwise(F.lit(cutoff_day)),
        kept,
    )
    old = assign_keys(old, "event_id", EVENT_KEY, materialize_input=False)
    opened = version(
        sides.filter(F.col("_new") & ~(F.col("_old") & same)), "new", cutoff_day, F.lit(OPEN_END), F.lit(True)
    )
    start = (old.agg(F.max("event_id")).first()[0] or 0) + 1
    opened = assign_keys(opened, "event_id", EVENT_KEY, start=start, materialize_input=False)
    return old.select(*EVENT_SCD_COLUMNS).unionByName(opened.select(*EVENT_SCD_COLUMNS))


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def unknown_symbol_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of change messages for tickers absent from the profiles."""
    inputs = Inputs(spark, source_dir)
    return build_unknown_symbol_updates(inputs.companies, inputs.updates)


def company_scd1_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked company dimension with attribute changes applied as type 1.

    Messages for unknown tickers are set aside in the job's quarantine table.
    """
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "company_scd1_apply")
    store.write(build_unknown_symbol_updates(inputs.companies, inputs.updates), "unknown_symbol_updates")
    linked = build_hierarchy(inputs.companies)["link_industries_normalized"]
    return build_company_scd1(linked, inputs.updates)


def company_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned company attributes, written as one snapshot."""
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "company_scd2_history")
    return store.write(build_company_scd2_history(inputs.companies, inputs.updates), "company_history")


def company_bitemporal_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store company attributes by when they were true and when they were known."""
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "company_bitemporal_history")
    return store.write(build_company_bitemporal_history(inputs.companies, inputs.updates), "company_known_history")


def price_event_scd2_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price events as current versions from 2025-01-01."""
    return build_price_event_scd2_init(build_price_event_dim(Inputs(spark, source_dir).prices_with("open", "close")))


def price_event_scd2_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price event versions after the late corrections, written as a new snapshot."""
    inputs = Inputs(spark, source_dir)
    store = TableStore.for_job(spark, "price_event_scd2_apply")
    return store.write(build_price_event_scd2_apply(inputs.raw_prices), "price_event_versions")
