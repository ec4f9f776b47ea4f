"""Slowly changing dimensions.

Type 1 overwrites attributes in place (a joined update). Type 2 keeps every version with a
validity interval read as ``[valid_from, valid_to)``; the open version ends on ``open_end`` and
is the only current one of its key. Both type 2 appliers skip changes equal to the current
version (NULL equals NULL), so replaying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.keys import assign_keys
from marketmart.operators.maintenance import add_columns, update_from, update_where

OPEN_END = date(9999, 12, 31)


def _same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL counting as equal to NULL."""
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in zip(left, right)], F.lit(True))


def _next_key_start(history: DataFrame, version_key: str) -> int:
    """First unused key: one more than the largest stored key (a single-value aggregate)."""
    top = history.agg(F.max(version_key)).first()[0]
    return (top or 0) + 1


def scd1_apply(
    dim: DataFrame,
    changes: DataFrame,
    key: str | Sequence[str],
    assignments: Mapping[str, str],
    prefer: Sequence[str],
) -> DataFrame:
    """Type 1: per key, the change with the largest ``prefer`` values overwrites the mapped columns.

    Changes for keys absent from ``dim`` are ignored; a NULL in the winning change overwrites.
    """
    return update_from(dim, changes, key, assignments, prefer)


def scd2_init(dim: DataFrame, as_of, open_end=OPEN_END) -> DataFrame:
    """Every row becomes the current version, valid from ``as_of`` to ``open_end``."""
    widened = add_columns(dim, {"valid_from": ("date", None), "valid_to": ("date", None), "is_current": ("boolean", True)})
    return update_where(widened, {"valid_from": F.lit(as_of).cast("date"), "valid_to": F.lit(open_end).cast("date")})


def scd2_apply_changes(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    change_date: str,
    version_key: str,
    prefer: Sequence[str],
    open_end=OPEN_END,
) -> DataFrame:
    """Type 2 over a batch of dated changes, several per key allowed.

    ``history`` holds ``version_key, *keys, *tracked, valid_from, valid_to, is_current``;
    ``changes`` holds ``*keys, change_date, *tracked`` plus the ``prefer`` columns. Per key and
    date only the change with the largest ``prefer`` values counts. Taking a key's changes by date,
    one not after the current ``valid_from`` is ignored and one equal to the version in force
    changes nothing; otherwise the version in force ends on the change date and a new one starts.
    Changes for keys with no current version are ignored.

    The version in force after a change always carries that change's values (equal or not), so a
    change is real exactly when it differs from its predecessor in date order: a ``lag`` over each
    key's own changes, with the current version as the first element. After the per-day
    reduction a key holds at most one change per date, which bounds that window.
    """
    keys, tracked = list(keys), list(tracked)
    payload = [c for c in tracked if c not in prefer]
    latest_per_day = (
        changes.groupBy(*keys, change_date)
        .agg(F.max(F.struct(*prefer, *payload)).alias("_best"))
        .select(*keys, change_date, *[F.col(f"_best.{c}").alias(c) for c in tracked])
    )
    current = history.filter("is_current")
    closed = history.filter(~F.col("is_current"))
    later = latest_per_day.join(
        current.select(*keys, F.col("valid_from").alias("_since")), keys, "inner"
    ).filter(F.col(change_date) > F.col("_since"))
    sequence = current.select(
        F.col(version_key).alias("_vk"), *keys, *tracked, F.col("valid_from").alias("_from")
    ).unionByName(
        later.select(F.lit(None).cast("long").alias("_vk"), *keys, *tracked, F.col(change_date).alias("_from"))
    )
    by_date = Window.partitionBy(*keys).orderBy("_from")
    real = sequence.withColumn(
        "_real",
        F.col("_vk").isNotNull()
        | ~_same([F.col(c) for c in tracked], [F.lag(c).over(by_date) for c in tracked]),
    ).filter("_real")
    versions = real.withColumn("_to", F.lead("_from").over(by_date)).select(
        "_vk",
        *keys,
        *tracked,
        F.col("_from").alias("valid_from"),
        F.coalesce(F.col("_to"), F.lit(open_end).cast("date")).alias("valid_to"),
        F.col("_to").isNull().alias("is_current"),
    )
    kept = versions.filter(F.col("_vk").isNotNull()).withColumnRenamed("_vk", version_key)
    fresh = versions.filter(F.col("_vk").isNull()).drop("_vk")
    fresh = assign_keys(fresh, version_key, [*keys, "valid_from"], start=_next_key_start(history, version_key))
    columns = history.columns
    return closed.select(*columns).unionByName(kept.select(*columns)).unionByName(fresh.select(*columns))


def scd2_merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    as_of,
    version_key: str,
    open_end=OPEN_END,
) -> DataFrame:
    """Type 2 against a full new snapshot taking effect on ``as_of``.

    Per key: equal to the current version, nothing changes; different, the current version closes
    on ``as_of`` and a new one opens; only in the snapshot, a version opens; current but absent from
    the snapshot, the version closes and none is current. Closed versions never change. One full
    outer join on the key, so both sides are shuffled once.
    """
    keys, compared = list(keys), list(compared)
    as_of_col = F.lit(as_of).cast("date")
    current = history.filter("is_current")
    closed = history.filter(~F.col("is_current"))
    new = snapshot.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in compared], F.lit(True).alias("_in_new"))
    joined = current.withColumn("_in_old", F.lit(True)).join(new, keys, "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    equal = _same([F.col(c) for c in compared], [F.col(f"_new_{c}") for c in compared])
    old_rows = joined.filter(in_old).select(
        *[F.col(c) for c in history.columns if c not in ("valid_to", "is_current")],
        F.when(in_new & equal, F.col("valid_to")).otherwise(as_of_col).alias("valid_to"),
        (in_new & equal).alias("is_current"),
    )
    opened = joined.filter(in_new & ~(in_old & equal)).select(
        *keys,
        *[F.col(f"_new_{c}").alias(c) for c in compared],
        as_of_col.alias("valid_from"),
        F.lit(open_end).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    opened = assign_keys(opened, version_key, list(keys), start=_next_key_start(history, version_key))
    columns = history.columns
    return (
        closed.select(*columns)
        .unionByName(old_rows.select(*columns))
        .unionByName(opened.select(*columns))
    )
