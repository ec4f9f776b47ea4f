"""Price events and per-ticker risk, both derived from the current price table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions import safe_divide
from marketmart.operators import assign_keys
from marketmart.plans.inputs import Inputs
from marketmart.store import materialize

MIN_MOVE = 0.005  # |close - open| / open above this is an event
MODERATE_MOVE = 0.005  # above this an event is Moderate Impact (below, with a lower MIN_MOVE, Low)
HIGH_MOVE = 0.05  # ... and above this a High Impact one
EVENT_TYPE = "Significant Price Change"
EVENT_DESCRIPTION = "A significant change in closing price compared to opening price."

HIGH_RISK = 0.02  # volatility above this: High
MODERATE_RISK = 0.01  # volatility above this: Moderate
RISK_TYPE = "Volatility"
RISK_DESCRIPTION = "Risk associated with high price fluctuations."
RISK_IMPACT = "High volatility indicates higher risk but also potential for higher returns."

EVENT_COLUMNS = [
    "event_id",
    "event_date",
    "event_name",
    "event_type",
    "event_description",
    "impact",
    "open_price",
    "close_price",
    "absolute_change",
]

RISK_COLUMNS = [
    "risk_id",
    "symbol",
    "risk_type",
    "risk_description",
    "risk_level",
    "related_sector",
    "impact_description",
    "volatility",
]


def move_size(open_price, close_price):
    """The change from open to close as a fraction of the open, without its sign."""
    return safe_divide(F.abs(close_price - open_price), open_price)


def is_significant(open_price, close_price, min_move: float = MIN_MOVE):
    """Both prices known, a non-zero open, and a relative move above ``min_move`` (never NULL)."""
    return F.coalesce(
        open_price.isNotNull() & close_price.isNotNull() & (open_price != 0) & (move_size(open_price, close_price) > min_move),
        F.lit(False),
    )


def impact(open_price, close_price, high_move: float = HIGH_MOVE, moderate_move: float = MODERATE_MOVE):
    """Impact tier of a move: High above ``high_move``, Moderate above ``moderate_move``, else Low.

    With the default event threshold every event moves more than ``moderate_move``, so Low only
    appears when events are detected with a lower ``min_move``.
    """
    move = move_size(open_price, close_price)
    return (
        F.when(move > high_move, "High Impact").when(move > moderate_move, "Moderate Impact").otherwise("Low Impact")
    )


def event_values(high_move: float = HIGH_MOVE) -> list[Column]:
    """The columns of an event, but for its number, from those of a price row."""
    o, c = F.col("open"), F.col("close")
    return [
        F.col("trade_date").alias("event_date"),
        F.col("symbol").alias("event_name"),
        F.lit(EVENT_TYPE).alias("event_type"),
        F.lit(EVENT_DESCRIPTION).alias("event_description"),
        impact(o, c, high_move).alias("impact"),
        o.alias("open_price"),
        c.alias("close_price"),
        F.abs(c - o).alias("absolute_change"),
    ]


def significant_moves(prices: DataFrame, min_move: float = MIN_MOVE, high_move: float = HIGH_MOVE) -> DataFrame:
    """Unnumbered events: ticker-days whose open-to-close move exceeds ``min_move``."""
    return prices.filter(is_significant(F.col("open"), F.col("close"), min_move)).select(*event_values(high_move))


def build_price_event_dim(
    prices: DataFrame, min_move: float = MIN_MOVE, high_move: float = HIGH_MOVE, materialize_input: bool = True
) -> DataFrame:
    """Significant moves numbered by ticker, then date.

    Their texts are added once they are numbered, so they aren't shuffled. ``materialize_input=False``
    suits prices read from a stored table.
    """
    moves = prices.filter(is_significant(F.col("open"), F.col("close"), min_move)).select("symbol", "trade_date", "open", "close")
    numbered = assign_keys(moves, "event_id", ["symbol", "trade_date"], materialize_input=materialize_input)
    return numbered.select("event_id", *event_values(high_move)).select(*EVENT_COLUMNS)


def move_volatility() -> Column:
    """Aggregate: sample std-dev of ``close - open`` over the mean close."""
    return safe_divide(F.stddev_samp(F.col("close") - F.col("open")), F.avg("close"))


def risk_level(volatility: Column, high: float = HIGH_RISK, moderate: float = MODERATE_RISK) -> Column:
    """High above ``high``, Moderate above ``moderate``, else Low, also where volatility is NULL."""
    return F.when(volatility > high, "High").when(volatility > moderate, "Moderate").otherwise("Low")


def build_risk_factor_dim(
    prices: DataFrame, companies: DataFrame, high: float = HIGH_RISK, moderate: float = MODERATE_RISK
) -> DataFrame:
    """Per ticker: sample std-dev of ``close - open`` over its mean close, classed by level.

    One aggregation by symbol with map-side partial sums (the standard deviation and mean are
    mergeable), then a lookup of the sector in the company profiles.
    """
    scored = prices.groupBy("symbol").agg(move_volatility().alias("volatility"))
    sectors = companies.select("symbol", F.col("sector").alias("related_sector"))
    with_sector = scored.join(sectors, "symbol", "left")
    rows = with_sector.select(
        "symbol",
        F.lit(RISK_TYPE).alias("risk_type"),
        F.lit(RISK_DESCRIPTION).alias("risk_description"),
        risk_level(F.col("volatility"), high, moderate).alias("risk_level"),
        "related_sector",
        F.lit(RISK_IMPACT).alias("impact_description"),
        "volatility",
    )
    return assign_keys(rows, "risk_id", ["symbol"]).select(*RISK_COLUMNS)


def build_refresh_risk_sectors(risk: DataFrame, company_sectors: DataFrame) -> DataFrame:
    """Set ``related_sector`` on Volatility rows whose ticker has a company.

    Risk rows are made from prices, so every ticker among them has some.

    ``company_sectors`` holds ``symbol, sector`` after attribute changes; a NULL sector overwrites.
    """
    fresh = company_sectors.select("symbol", F.col("sector").alias("_sector"), F.lit(True).alias("_hit"))
    joined = risk.join(fresh, "symbol", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("risk_type") == RISK_TYPE)
    return joined.withColumn("related_sector", F.when(hit, F.col("_sector")).otherwise(F.col("related_sector"))).select(
        *RISK_COLUMNS
    )


def build_risk_price_rows(risk: DataFrame, prices: DataFrame) -> DataFrame:
    """Every price row with the risk row of its ticker.

    The risk side is one row per ticker, an aggregate of the same feed: adaptive execution measures
    it once computed and broadcasts it when small, without computing it twice for a size check.
    """
    risk_side = risk.select("risk_id", "symbol", "risk_level", "volatility")
    return prices.select("symbol", "trade_date", "open", "close", "volume").join(risk_side, "symbol").select(
        "risk_id", "symbol", "risk_level", "volatility", "trade_date", "open", "close", "volume"
    )


def build_risk_level_by_sector(risk: DataFrame) -> DataFrame:
    """Tickers and mean volatility per sector and risk level."""
    return risk.groupBy("related_sector", "risk_level").agg(
        F.count(F.lit(1)).alias("tickers"), F.avg("volatility").alias("avg_volatility")
    )


# ----------------------------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def price_event_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Significant daily price moves as events."""
    return build_price_event_dim(Inputs(spark, source_dir).prices_with("open", "close"))


def risk_factor_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-ticker volatility risk with sector."""
    inputs = Inputs(spark, source_dir)
    return build_risk_factor_dim(inputs.prices_with("open", "close"), inputs.companies)


def refresh_risk_sectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk rows with sectors refreshed from companies after their attribute changes."""
    from marketmart.plans.hierarchy import build_company_dim
    from marketmart.plans.history import build_company_scd1

    inputs = Inputs(spark, source_dir)
    prices = inputs.prices_with("open", "close")
    risk = build_risk_factor_dim(prices, inputs.companies)
    companies_now = build_company_scd1(build_company_dim(inputs.companies), inputs.updates)
    return build_refresh_risk_sectors(risk, companies_now.select("symbol", "sector"))


def risk_price_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each risk row paired with every price row of its ticker."""
    inputs = Inputs(spark, source_dir)
    prices = materialize(inputs.prices_with("open", "close", "volume"))  # both for the risk and for the rows
    return build_risk_price_rows(build_risk_factor_dim(prices, inputs.companies), prices)


def risk_level_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticker counts and mean volatility per sector and risk level."""
    inputs = Inputs(spark, source_dir)
    return build_risk_level_by_sector(build_risk_factor_dim(inputs.prices_with("open", "close"), inputs.companies))
