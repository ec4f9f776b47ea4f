"""Exact medians per group without holding a group's values in one task.

A mergeable quantile sketch (``percentile_approx``) brackets the middle ranks of each group; one
counting pass checks that the bracket really holds them (otherwise the bracket widens to the
whole group, so the result is always exact). Only the distinct values inside the bracket, with
their multiplicities, are then ranked, a set about ``6 / accuracy`` of the group wide. Ties
collapse into one row with a count before any window runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_by: Sequence[str], value: str, accuracy: int = 100_000) -> DataFrame:
    """``group_by..., median`` (double): the middle value, or the mean of the two middle values.

    NULL values are ignored; groups with no value are absent. NULLs in the group columns form a
    group of their own.
    """
    group_by = list(group_by)
    eps = 1.0 / accuracy
    group = F.struct(*[F.col(g) for g in group_by]).alias("_grp")
    values = df.select(group, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    quantiles = F.array(F.lit(max(0.0, 0.5 - 3 * eps)), F.lit(min(1.0, 0.5 + 3 * eps)))
    stats = values.groupBy("_grp").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", quantiles, accuracy).alias("_q")
    )
    stats = stats.select(
        "_grp",
        "_n",
        F.floor((F.col("_n") + 1) / 2).alias("_k1"),
        (F.floor(F.col("_n") / 2) + 1).alias("_k2"),
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
    )
    bracketed = values.join(stats, "_grp")
    checks = bracketed.groupBy("_grp").agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"),
    )
    bounds = stats.join(checks, "_grp")
    holds = (F.col("_below") < F.col("_k1")) & (F.col("_upto") >= F.col("_k2"))
    bounds = bounds.select(
        "_grp",
        "_k1",
        "_k2",
        F.when(holds, F.col("_lo")).otherwise(F.lit(float("-inf"))).alias("_lo"),
        F.when(holds, F.col("_hi")).otherwise(F.lit(float("inf"))).alias("_hi"),
        F.when(holds, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    inside = (
        values.join(bounds, "_grp")
        .filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy("_grp", "_v", "_k1", "_k2", "_below")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    upto = Window.partitionBy("_grp").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_rank", F.col("_below") + F.sum("_c").over(upto))
    picked = ranked.groupBy("_grp").agg(
        F.min(F.when(F.col("_rank") >= F.col("_k1"), F.col("_v"))).alias("_v1"),
        F.min(F.when(F.col("_rank") >= F.col("_k2"), F.col("_v"))).alias("_v2"),
    )
    return picked.select(
        *[F.col(f"_grp.{g}").alias(g) for g in group_by],
        ((F.col("_v1") + F.col("_v2")) / 2).alias("median"),
    )
