"""Small hand-made inputs under the declared raw schemas (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from marketmart.sources.schemas import COMPANY_PROFILES, LABOR_STATS, PROFILE_UPDATES, STOCK_PRICES

ARRIVAL = dt.datetime(2024, 6, 1, 12, 0)


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def profiles(spark, rows):
    base = {"profile_date": dt.date(2019, 1, 1)}
    return _frame(spark, COMPANY_PROFILES, [{**base, **r} for r in rows])


def prices(spark, rows):
    """Raw feed rows; ``trade_date`` is text and ``ingested_at`` defaults to one arrival time."""
    base = {"ingested_at": ARRIVAL, "source_file": "landing/test.csv"}
    return _frame(spark, STOCK_PRICES, [{**base, **r} for r in rows])


def labor(spark, rows):
    return _frame(spark, LABOR_STATS, rows)


def updates(spark, rows):
    return _frame(spark, PROFILE_UPDATES, rows)
