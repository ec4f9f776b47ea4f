"""Constraint checks reported as rows instead of enforced at write time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "constraint_type", "column_name", "key_value", "violating_rows"]


def _violations(rows: DataFrame, table: str, kind: str, column: str) -> DataFrame:
    return rows.select(
        F.lit(table).alias("table_name"),
        F.lit(kind).alias("constraint_type"),
        F.lit(column).alias("column_name"),
        F.col("key_value").cast("string").alias("key_value"),
        F.col("violating_rows").cast("long").alias("violating_rows"),
    )


def check_constraints(
    df: DataFrame,
    table: str,
    primary_key: str | None = None,
    unique: Sequence[str] = (),
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rows describing every violated constraint of ``table``.

    * primary key: a NULL key (one row with the count) and every value held by several rows;
    * unique: every non-NULL value held by several rows (NULLs never collide);
    * not null: one row with the number of NULLs;
    * length: one row with the number of values longer than the limit.

    All counts come from one aggregation per key column, so the table is read once per check.
    """
    parts = []
    key_columns = ([primary_key] if primary_key else []) + list(unique)
    for column in key_columns:
        kind = "primary_key" if column == primary_key else "unique"
        dupes = (
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("violating_rows"))
            .filter("violating_rows > 1")
        )
        parts.append(_violations(dupes, table, kind, column))
    null_checks = list(not_null) + ([primary_key] if primary_key and primary_key not in not_null else [])
    length_checks = dict(max_length or {})
    if null_checks or length_checks:
        aggs = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in null_checks]
        aggs += [F.count_if(F.length(c) > n).alias(f"length:{c}") for c, n in length_checks.items()]
        counts = df.agg(*aggs)
        for c in null_checks:
            kind = "primary_key" if c == primary_key else "not_null"
            rows = counts.select(F.lit(None).alias("key_value"), F.col(f"`null:{c}`").alias("violating_rows"))
            parts.append(_violations(rows.filter("violating_rows > 0"), table, kind, c))
        for c, n in length_checks.items():
            rows = counts.select(F.lit(f"> {n}").alias("key_value"), F.col(f"`length:{c}`").alias("violating_rows"))
            parts.append(_violations(rows.filter("violating_rows > 0"), table, "length", c))
    if not parts:
        return df.sparkSession.createDataFrame([], "table_name string, constraint_type string, "
                                               "column_name string, key_value string, violating_rows long")
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(
    child: DataFrame,
    parent: DataFrame,
    child_column: str,
    parent_column: str,
    child_key: str,
    fk_name: str,
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row (NULL references are valid)."""
    parents = parent.select(F.col(parent_column).alias("_ref")).filter(F.col("_ref").isNotNull())
    refs = child.select(F.col(child_key).alias("child_key"), F.col(child_column).alias("_ref")).filter(
        F.col("_ref").isNotNull()
    )
    orphans = refs.join(parents, "_ref", "left_anti")
    return orphans.select(
        F.lit(fk_name).alias("fk_name"),
        F.col("child_key").cast("long").alias("child_key"),
        F.col("_ref").cast("long").alias("orphan_value"),
    )
