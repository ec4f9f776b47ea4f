"""How far prices move: quantiles over any run of months, and calm and turbulent regimes.

Both work on one summary per month, so daily rows are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions import safe_divide
from marketmart.plans.facts import build_symbol_daily_returns, fact_rows
from marketmart.plans.inputs import Inputs
from marketmart.store import TableStore

#: Values that a quantile sketch keeps at its top level. Ranks are then off by well under 1 %.
SKETCH_SIZE = 1500
SPANS = (1, 3, 12)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
#: Added to a regime's mean square, so that days without any move have a finite cost.
LEAST_SQUARE = 1e-8


def build_monthly_move_sketches(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Per sector and month, a quantile sketch of the signed daily moves and their number."""
    move = safe_divide(F.col("closing_price") - F.col("opening_price"), F.col("opening_price"))
    moves = fact.select("symbol", F.trunc("date", "month").alias("month_start"), move.alias("move")).filter("move IS NOT NULL")
    by_sector = moves.join(companies.select("symbol", "sector"), "symbol").groupBy("sector", "month_start")
    return by_sector.agg(F.count("*").alias("moves"), F.kll_sketch_agg_double("move", F.lit(SKETCH_SIZE)).alias("sketch"))


def build_move_quantiles(sketches: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Quantiles of the moves of each sector in the ``span_months`` months up to each month.

    Only the monthly sketches are merged, whatever the period. A month appears if the sector has a
    move in it. The error of a quantile's rank is far below 1 % of the moves.
    """
    reach = F.array(*[F.struct(F.lit(span).alias("span_months"), F.lit(ago).alias("ago")) for span in spans for ago in range(span)])
    spread = sketches.select("sector", "month_start", "moves", "sketch", F.inline(reach))
    merged = spread.groupBy("sector", F.expr("add_months(month_start, ago)").alias("month_start"), "span_months").agg(
        F.sum("moves").alias("moves"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"), F.min("ago").alias("_last")
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.filter("_last = 0").select("sector", "month_start", "span_months", "moves", *found)


def split_into_regimes(days: np.ndarray, squares: np.ndarray) -> list[int]:
    """The first month of each regime, for months with so many returns and such sums of squares.

    A regime costs the number of its returns times the logarithm of their mean square, plus a fixed
    price. The cheapest split up to each month extends the cheapest split up to an earlier one. An
    earlier month is dropped for good once a split there can't win any more.
    """
    total, square = np.concatenate(([0], np.cumsum(days))), np.concatenate(([0.0], np.cumsum(squares)))
    price = 2 * np.log(total[-1])
    best, origin = np.zeros(len(total)), np.zeros(len(total), dtype=int)
    starts = np.array([0])
    for end in range(1, len(total)):
        n = total[end] - total[starts]
        cost = best[starts] + n * np.log(np.maximum(square[end] - square[starts], 0.0) / n + LEAST_SQUARE)
        least = cost.argmin()
        best[end], origin[end] = cost[least] + price, starts[least]
        starts = np.append(starts[cost <= best[end] + 1e-9], end)
    found = [len(days)]
    while found[-1]:
        found.append(int(origin[found[-1]]))
    return found[:0:-1]


def build_price_regimes(returns: DataFrame) -> DataFrame:
    """Each ticker's history split into runs of months of like volatility, at the lowest total cost.

    The number of regimes follows from the data. A task gets one row per month of a ticker.
    """
    known = returns.filter("daily_return IS NOT NULL")
    months = known.groupBy("symbol", F.trunc("trade_date", "month").alias("month_start")).agg(
        F.count("*").alias("days"), F.sum(F.col("daily_return") * F.col("daily_return")).alias("square")
    )

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month_start", ignore_index=True)
        starts = split_into_regimes(rows["days"].to_numpy(), rows["square"].to_numpy())
        parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pd.DataFrame(
            [
                (p["symbol"].iat[0], i, p["month_start"].iat[0], p["month_start"].iat[-1], p["days"].sum(), np.sqrt(p["square"].sum() / p["days"].sum()))
                for i, p in enumerate(parts, 1)
            ],
            columns=["symbol", "regime_no", "start_month", "end_month", "return_days", "volatility"],
        )

    schema = "symbol string, regime_no int, start_month date, end_month date, return_days long, volatility double"
    return months.groupBy("symbol").applyInPandas(split, schema)


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def move_quantiles_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low, middle and high quantiles of daily moves per sector over 1, 3 and 12 months.

    The monthly sketches are stored; they answer any other run of months as well.
    """
    inputs = Inputs(spark, source_dir)
    sketches = build_monthly_move_sketches(fact_rows(inputs.prices_with("open", "close", "volume"), inputs.companies), inputs.companies)
    return build_move_quantiles(TableStore.for_job(spark, "move_quantiles").write(sketches, "monthly_moves"))


def price_regimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calm and turbulent regimes of each ticker, in whole months."""
    return build_price_regimes(build_symbol_daily_returns(Inputs(spark, source_dir).prices_with("close")))
