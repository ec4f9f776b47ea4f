"""Insert and update semantics for immutable tables.

Each function returns the new version of a table; nothing is changed in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, ShortType, StructType


def _as_list(value) -> list:
    return [value] if isinstance(value, str) else list(value)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Insert semantics: the schema's columns in order, missing ones NULL, values in declared types.

    Decimal columns are rounded half away from zero to their scale and integer columns rounded to
    whole numbers before the cast (a plain cast would truncate).
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(field.name)
        source_type = df.schema[field.name].dataType
        numeric_source = source_type.typeName() in ("double", "float") or isinstance(source_type, DecimalType)
        if isinstance(field.dataType, DecimalType) and numeric_source:
            value = F.round(value.cast("decimal(38,12)"), field.dataType.scale)
        elif isinstance(field.dataType, (IntegerType, LongType, ShortType)) and numeric_source:
            value = F.round(value.cast("decimal(38,12)"), 0)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] | None) -> DataFrame:
    """Reduce ``df`` to one row per key.

    With ``prefer`` (column names), the row with the largest ``prefer`` values wins, compared in
    order; otherwise any row. Both are aggregations with a map-side step, so a key holding a large
    share of the rows never gathers in one task.
    """
    if not prefer:
        return df.dropDuplicates(list(keys))
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    best = df.groupBy(*keys).agg(F.max(F.struct(*prefer, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*prefer, *rest]]).select(*df.columns)


def insert_missing(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    prefer: Sequence[str] | None = None,
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: add source rows whose key is not yet stored.

    Keys repeated within the batch insert once (the row with the largest ``prefer`` values). Stored rows never
    change, so running it again with the same source changes nothing.
    """
    keys = _as_list(keys)
    fresh = _one_per_key(source, keys, prefer).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def update_where(df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None) -> DataFrame:
    """``UPDATE ... SET ... WHERE``: every right-hand side reads the old row; a NULL condition
    matches nothing."""
    if condition is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: str | Sequence[str],
    assignments: Mapping[str, str],
    prefer: Sequence[str] | None = None,
) -> DataFrame:
    """Joined update (``UPDATE target SET t.c = s.x FROM source``).

    ``assignments`` maps a target column to a source column. The source is reduced to one row per
    key first (the row with the largest ``prefer`` values), so the row count is preserved. Unmatched rows keep
    their values; on a matched row a NULL source value overwrites.
    """
    on = _as_list(on)
    wanted = list(dict.fromkeys([*on, *(prefer or []), *assignments.values()]))
    picked = _one_per_key(source.select(*wanted), on, prefer)
    renamed = picked.select(
        *on,
        F.lit(True).alias("_matched"),
        *[F.col(s).alias(f"_new_{t}") for t, s in assignments.items()],
    )
    joined = target.join(renamed, on, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        *[
            (F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def update_where_exists(
    target: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """``UPDATE ... WHERE EXISTS (SELECT 1 FROM other WHERE keys match)``."""
    on = _as_list(on)
    flags = other.select(*on).distinct().withColumn("_exists", F.lit(True))
    flagged = target.join(flags, on, "left")
    return update_where(flagged, assignments, F.col("_exists")).select(*target.columns)


def add_columns(df: DataFrame, columns: Mapping[str, tuple[str, object]]) -> DataFrame:
    """``ALTER TABLE ADD COLUMN``: ``{name: (type, default)}``; existing rows get the default."""
    return df.withColumns({name: F.lit(default).cast(dtype) for name, (dtype, default) in columns.items()})
