"""Places of rows in one order over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import stored


def with_places(rows: DataFrame, order_by: Sequence[Column], size: Column | None = None) -> DataFrame:
    """``rows`` with place (from 0) and before, the total ``size`` of all earlier rows.

    Rows are dealt to partitions by ranges of the order. Each partition numbers its own rows and
    adds the totals of the partitions before it, one row for each. Equal rows are dealt out as
    well, in any order among themselves. Keep ``rows`` narrow: they are shuffled twice. Columns
    named place and before are replaced.
    """
    row, tie, part, local, sofar = "_row", "_tie", "_part", "_local", "_sofar"
    keyed = rows.select(
        F.struct(*[rows[c] for c in rows.columns if c not in ("place", "before")]).alias(row),
        F.struct(*order_by).alias("_order"),
        (F.lit(0) if size is None else size).cast("long").alias("_size"),
        F.monotonically_increasing_id().alias(tie),
    )
    # Drawing the ranges reads the rows once more, so costly columns are computed before.
    keyed = stored(keyed, "keyed")
    # Stored, so that the ranges are drawn once and every later step sees the same partitions.
    ranged = stored(keyed.repartitionByRange("_order", tie).withColumn(part, F.spark_partition_id()), "ranges")
    totals = ranged.groupBy(part).agg(F.count("*").alias("n"), F.sum("_size").alias("total"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(part, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in ("n", "total")])
    within = Window.partitionBy(part).orderBy("_order", tie)
    counted = ranged.withColumns(
        {
            local: F.row_number().over(within) - 1,
            sofar: F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"),
        }
    )
    # One row per partition, however many rows there are.
    placed = counted.join(F.broadcast(starts), part)
    return placed.select(f"{row}.*", (F.col("_n") + F.col(local)).alias("place"), (F.col("_total") + F.col(sofar)).alias("before"))
