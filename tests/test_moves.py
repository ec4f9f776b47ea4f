"""Quantiles over months and volatility regimes against searches in memory."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from marketmart.plans.facts import build_symbol_daily_returns, fact_rows
from marketmart.plans.inputs import Inputs
from marketmart.plans.moves import build_monthly_move_sketches, build_move_quantiles, build_price_regimes, split_into_regimes


def test_quantiles_of_any_span_have_the_right_rank(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    fact = fact_rows(inputs.prices, inputs.companies)
    sectors = {row.symbol: row.sector for row in inputs.companies.collect()}
    moves = defaultdict(list)
    for row in fact.collect():
        if row.opening_price and row.closing_price is not None:
            month = row.date.year * 12 + row.date.month - 1
            moves[sectors[row.symbol], month].append((row.closing_price - row.opening_price) / row.opening_price)
    found = build_move_quantiles(build_monthly_move_sketches(fact, inputs.companies)).collect()
    assert len(found) == 3 * len(moves) and max(row.moves for row in found) > 1000
    for row in found:
        month = row.month_start.year * 12 + row.month_start.month - 1
        own = np.sort(sum((moves.get((row.sector, month - ago), []) for ago in range(row.span_months)), []))
        n = len(own)
        assert row.moves == n
        for q, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            low, high = (min(max(math.ceil(round((q + e) * n, 9)), 1), n) for e in (-0.01, 0.01))
            assert own[low - 1] <= value <= own[high - 1] and value in own


def cost_of(days, squares, starts):
    ends = [*starts[1:], len(days)]
    parts = [(sum(days[a:b]), sum(squares[a:b])) for a, b in zip(starts, ends)]
    return sum(n * math.log(s / n + 1e-8) + 2 * math.log(sum(days)) for n, s in parts)


@pytest.mark.parametrize("seed", range(20))
def test_split_has_the_lowest_cost_of_all(seed):
    draw = random.Random(seed)
    days = [draw.randrange(1, 23) for _ in range(11)]
    squares = [n * draw.choice([0.0, 1e-4, 1e-4, 9e-4]) * draw.uniform(0.7, 1.3) for n in days]
    splits = ([0, *(i + 1 for i in range(10) if bits >> i & 1)] for bits in range(1 << 10))
    assert cost_of(days, squares, split_into_regimes(np.array(days), np.array(squares))) == pytest.approx(min(cost_of(days, squares, s) for s in splits))


def test_regimes_cover_each_history(spark, small_dir):
    returns = build_symbol_daily_returns(Inputs(spark, small_dir).prices)
    known = defaultdict(int)
    for row in returns.filter("daily_return IS NOT NULL").collect():
        known[row.symbol] += 1
    found = defaultdict(list)
    for row in build_price_regimes(returns).orderBy("symbol", "regime_no").collect():
        found[row.symbol].append(row)
    assert {symbol: sum(row.return_days for row in rows) for symbol, rows in found.items()} == known
    for rows in found.values():
        assert [row.regime_no for row in rows] == list(range(1, len(rows) + 1))
        assert all(a.end_month < b.start_month for a, b in zip(rows, rows[1:]))
