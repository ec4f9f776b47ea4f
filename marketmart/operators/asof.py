"""As-of join: each row takes the latest report on or before its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    rows: DataFrame,
    reports: DataFrame,
    key: str,
    at: str,
    reported_at: str,
    values: Sequence[str],
    period: str = "month",
) -> DataFrame:
    """``rows`` with ``reported_at`` and ``values`` of the latest report of their ``key``.

    Both sides carry the column ``key``, and the times are dates or timestamps. A report may be of
    any age, but never later than the row. Rows without one, or with a NULL key or time, get NULLs, and
    no row is lost or doubled. ``reports`` has one row per key and time.

    Rows and reports are put in one sequence and each report is carried forward to the rows after it.
    The sequence is cut by ``period``, so that one key is spread over many tasks. What holds at the
    start of a period is found from the last report of each earlier one. ``rows`` is read twice, so
    store it first where it is costly.
    """
    report = F.struct(F.col(reported_at).alias("at"), *values)
    known = reports.filter(F.col(key).isNotNull() & F.col(reported_at).isNotNull())
    known = known.select(F.col(key).alias("_key"), F.trunc(reported_at, period).alias("_period"), report.alias("_report"))
    # Rows that can't have a report are dealt out by day, as they may be many.
    start = F.when(F.col(key).isNull(), F.to_date(at)).otherwise(F.trunc(at, period))
    sequence = rows.select(F.col(key).alias("_key"), start.alias("_period"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))

    nothing = F.lit(None).cast(known.schema["_report"].dataType)
    periods = sequence.filter("_key IS NOT NULL").select("_key", "_period", nothing.alias("_report")).distinct().union(known)
    last = periods.groupBy("_key", "_period").agg(F.max("_report").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    opening = last.select("_key", "_period", F.last("_last", ignorenulls=True).over(earlier).alias("_report"))

    no_row = F.lit(None).cast(sequence.schema["_row"].dataType).alias("_row")
    time_type = sequence.schema["_at"].dataType
    # An opening has no time and so comes first, and a report comes before the rows of the same time.
    carried = opening.select("_key", "_period", F.lit(None).cast(time_type).alias("_at"), F.lit(0).alias("_order"), no_row, "_report")
    reported = known.select("_key", "_period", F.col("_report.at").cast(time_type).alias("_at"), F.lit(1).alias("_order"), no_row, "_report")
    waiting = sequence.select("_key", "_period", "_at", F.lit(2).alias("_order"), "_row", nothing.alias("_report"))
    sofar = Window.partitionBy("_key", "_period").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    found = carried.union(reported).union(waiting).withColumn("_report", F.last("_report", ignorenulls=True).over(sofar))
    return found.filter("_order = 2").select("_row.*", F.col("_report.at").alias(reported_at), *[F.col(f"_report.{v}").alias(v) for v in values])
