"""Surrogate keys numbered 1, 2, 3, ... in a given order, without a single-task global window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows
are grouped on the leading column(s) of the order: each group is numbered with ``row_number``
inside its own task, and starts after the running total of the sizes of all earlier groups.
Only the per-group row counts, one row per group, pass through a single task.

Every step is a deterministic function of the data, so the count branch and the numbering branch
agree however Spark plans or re-executes them: keys are always distinct and gap-free, and with a
unique order they are the same on every run.

The leading columns should be coarse (a date, a ticker): a group's rows are numbered in one task,
and the count table has one row per group. The input is computed once and checkpointed, so an
expensive upstream plan is not run again for the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.store import materialize


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def assign_keys(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    group_by: Sequence[str] | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start + 1, ...`` in ``order_by`` order.

    String entries of ``order_by`` sort ascending with NULLs last. ``group_by`` (default: the
    first entry of ``order_by``, which must then be a column name) must be a prefix of the order,
    sorted ascending with NULLs last. NULLs in the group columns form groups of their own. Rows
    tied on the whole order get their numbers in arbitrary order among themselves. The new column
    comes first.

    ``materialize_input=False`` skips the checkpoint when the input is cheap to recompute (a scan
    of a dimension-sized table).
    """
    if group_by is None:
        if not isinstance(order_by[0], str):
            raise ValueError("pass group_by when the first order column is an expression")
        group_by = [order_by[0]]
    group_by = list(group_by)
    order = _order_columns(order_by)
    # The counts and the numbered rows read one computed copy of the input.
    if materialize_input:
        df = materialize(df)
    # A struct of the group columns is never NULL and compares NULL fields as equal, so it is a
    # single, NULL-safe key for both the window and the join.
    group_key = F.struct(*[F.col(c) for c in group_by])
    keyed = df.withColumn("_grp", group_key)
    sizes = keyed.groupBy("_grp").agg(F.count(F.lit(1)).alias("_rows"))
    group_order = [F.col(f"_grp.{c}").asc_nulls_last() for c in group_by]
    earlier = Window.orderBy(*group_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_grp", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_grp").orderBy(*order)
    numbered = keyed.withColumn("_rn", F.row_number().over(within)).join(offsets, "_grp")
    key = (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast("long").alias(name)
    return numbered.select(key, *[F.col(c) for c in df.columns if c != name])
