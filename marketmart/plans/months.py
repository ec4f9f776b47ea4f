"""Summaries per ticker and month from which whole-history figures follow.

A late or corrected record changes only the month of its trading day, so a maintained table
recomputes that month and leaves the rest. The summaries of a ticker's months then combine to its
figures: sums and counts add up, and runs of significant moves join where one month ends in a run
and the next starts with one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions import safe_divide
from marketmart.plans.events import HIGH_MOVE, MIN_MOVE, is_significant, move_size

MONTH = ["symbol", "month_start"]


def _with_month(rows: DataFrame, date: str) -> DataFrame:
    """``rows`` with the first day of the month of ``date``. Rows that have it keep how they are dealt out."""
    return rows if "month_start" in rows.columns else rows.withColumn("month_start", F.trunc(date, "month"))


def build_ticker_month_partials(fact: DataFrame) -> DataFrame:
    """Sums and counts of the fact per ticker and month."""
    weighted = F.col("volume").cast("double") * F.col("opening_price")
    return _with_month(fact, "date").groupBy(*MONTH).agg(
        F.count("*").alias("fact_rows"),
        F.count("volume").alias("volume_rows"),
        F.sum("volume").alias("total_volume"),
        F.max("volume").alias("max_volume"),
        F.sum(weighted).alias("weighted_sum"),
    )


def vwap_from_partials(partials: DataFrame) -> DataFrame:
    """Whole-history VWAP of the opening price per ticker."""
    sums = partials.groupBy("symbol").agg(F.sum("weighted_sum").alias("weighted"), F.sum("total_volume").alias("volume"))
    return sums.select("symbol", safe_divide(F.col("weighted"), F.col("volume").cast("double")).alias("vwap"))


def monthly_volume_from_partials(partials: DataFrame) -> DataFrame:
    """Total and largest ticker-day volume per month over all tickers."""
    return partials.groupBy("month_start").agg(F.sum("total_volume").alias("total_volume"), F.max("max_volume").alias("max_volume"))


def build_month_runs(prices: DataFrame, min_move: float = MIN_MOVE, high_move: float = HIGH_MOVE) -> DataFrame:
    """Per ticker and month, the runs of successive trading days with a significant move.

    ``runs`` lists them in order of time. ``opens`` and ``closes`` tell whether a run includes the
    first or the last trading day of the month. A month that ends in a day without such a move has a
    last run of no days, so every month has at least one.
    """
    o, c = F.col("open"), F.col("close")
    days = _with_month(prices, "trade_date").select(*MONTH, "trade_date", is_significant(o, c, min_move).alias("event"), move_size(o, c).alias("move"))
    month = Window.partitionBy(*MONTH)
    calm = F.count_if(~F.col("event"))
    # A run is the days with a move that follow the same number of days without.
    days = days.withColumns({"calm": calm.over(month.orderBy("trade_date")), "all_calm": calm.over(month)})
    # Of the days without, only the last of a month matters from here on.
    days = days.filter(F.col("event") | (F.col("calm") == F.col("all_calm")))
    moved = {c: F.when(F.col("event"), F.col(c)) for c in ("trade_date", "move")}
    runs = days.groupBy(*MONTH, "calm", "all_calm").agg(
        F.min(moved["trade_date"]).alias("start_date"),
        F.max(moved["trade_date"]).alias("end_date"),
        F.count_if("event").alias("event_days"),
        # Of equal moves the earliest day counts, which is the largest if days count backwards.
        F.max(F.when(F.col("event"), F.struct("move", (-F.unix_date("trade_date")).alias("day")))).alias("peak"),
        F.coalesce(F.max(moved["move"]) > high_move, F.lit(False)).alias("high"),
    )
    some = F.col("event_days") > 0
    last = F.col("calm") == F.col("all_calm")
    run = F.struct("calm", "start_date", "end_date", "event_days", "peak", "high", (some & (F.col("calm") == 0)).alias("opens"), (some & last).alias("closes"))
    return runs.filter(some | last).groupBy(*MONTH).agg(F.array_sort(F.collect_list(run)).alias("runs"))


def build_volatility_episodes(month_runs: DataFrame) -> DataFrame:
    """Longest runs of successive trading days with a significant move, across months.

    A ticker has few runs, however often its prices were sent, so they fit one window.
    """
    runs = month_runs.select(*MONTH, F.inline("runs"))
    in_time = Window.partitionBy("symbol").orderBy("month_start", "calm")
    goes_on = F.col("opens") & F.coalesce(F.lag("closes").over(in_time), F.lit(False))
    numbered = runs.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_episode", F.sum("_starts").over(in_time))
    episodes = numbered.filter("event_days > 0").groupBy("symbol", "_episode").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("event_days").alias("event_days"),
        F.max("peak").alias("peak"),
        F.when(F.bool_or("high"), "High Impact").otherwise("Moderate Impact").alias("impact"),
    )
    peak_date = F.date_from_unix_date(-F.col("peak.day")).alias("peak_date")
    return episodes.select("symbol", "start_date", "end_date", "event_days", peak_date, F.col("peak.move").alias("peak_move"), "impact")
