"""Runs of significant moves, joined across months, against a walk through each ticker's days.

All prices are made up for the test.
"""

import datetime as dt
import random
from itertools import groupby

from marketmart.plans.months import build_month_runs, build_volatility_episodes

PRICES = "symbol string, trade_date date, open double, close double"


def test_episodes_equal_a_walk_through_the_days(spark):
    draw = random.Random(8)
    closes = [100.0, 100.4, 101.0, 99.0, 94.0, 106.0, None]
    chances = {"OFTEN": [1, 0, 20, 20, 5, 5, 0], "MIXED": [5, 5, 5, 5, 1, 1, 1], "SELDOM": [30, 5, 1, 1, 0, 0, 1]}
    rows = []
    for symbol, weights in chances.items():
        for n in range(400):
            if draw.random() < 0.3:  # not every day is traded, and some months have few days
                rows.append((symbol, dt.date(2020, 1, 1) + dt.timedelta(days=n), 100.0, draw.choices(closes, weights)[0]))
    rows += [("ALWAYS", dt.date(2020, m, 28), 100.0, 110.0) for m in (1, 2, 5, 9)] + [("NEVER", dt.date(2020, 1, 3), 0.0, 5.0)]
    expected = []
    for symbol, days in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        moves = [(day, abs(close - start) / start if close and start else 0.0) for _, day, start, close in days]
        for event, run in groupby(moves, key=lambda m: m[1] > 0.005):
            run = list(run)
            peak_date, peak = max(run, key=lambda m: (m[1], -m[0].toordinal()))
            if event:
                impact = "High Impact" if peak > 0.05 else "Moderate Impact"
                expected.append((symbol, run[0][0], run[-1][0], len(run), peak_date, peak, impact))
    found = build_volatility_episodes(build_month_runs(spark.createDataFrame(rows, PRICES)))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert any(run[2].month != run[1].month for run in expected) and ("ALWAYS", 4) in {(run[0], run[3]) for run in expected}
