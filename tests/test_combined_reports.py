"""Reports over prices, companies and labour statistics on small tables (all values made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from marketmart.plans import combined
from marketmart.sources import current_prices, labor_rows
from marketmart.sources.schemas import REGION_CODES
from tests import rows


def test_overnight_moves_change_the_risk_level(spark):
    # AAA never moves within a day but jumps between days; BBB has a single day.
    days = [("AAA", "2020-01-02", 100.0), ("AAA", "2020-01-03", 110.0), ("AAA", "2020-01-06", 99.0), ("BBB", "2020-01-02", 5.0)]
    raw = rows.prices(spark, [dict(symbol=s, trade_date=d, open=p, close=p) for s, d, p in days])
    companies = rows.profiles(spark, [dict(symbol="AAA", sector="Energy")])
    found = {r.symbol: r for r in combined.build_return_risk_scores(current_prices(raw), companies).collect()}
    a, b = found["AAA"], found["BBB"]
    assert (a.related_sector, a.return_count, a.return_risk_level, a.move_volatility, a.move_risk_level, a.level_changed) == (
        "Energy", 2, "High", 0.0, "Low", True,
    )
    assert a.return_volatility == pytest.approx(0.2 / 2**0.5)
    assert tuple(b) == ("BBB", None, 0, None, "Low", None, "Low", False)


def test_changes_need_a_rate_in_the_month_before(spark):
    reported = [
        ("01", "2020-01-01", 4.0), ("01", "2020-01-01", 4.0), ("01", "2020-01-01", 6.0),  # mean of 4 and 6
        ("01", "2020-02-01", 7.0), ("01", "2020-04-01", 1.0), ("02", "2020-01-01", 3.0), ("02", "2020-02-01", 4.0),
        ("02", "2020-03-01", None), ("02", "2020-03-01", float("nan")), ("03", "2/1/2020", 9.0),
    ]
    labor = labor_rows(rows.labor(spark, [dict(fips_code=f, report_date=d, unemployment_rate=r) for f, d, r in reported]))
    assert [tuple(r) for r in combined.build_unemployment_changes(labor).collect()] == [(dt.date(2020, 2, 1), 1.5)]


def test_every_lag_has_a_row(spark):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3, 4)]
    # Unemployment falls a month after the market rises; the last month has no return.
    series = list(zip(months, [0.1, 0.2, 0.4, None], [None, -1.0, -2.0, -4.0]))
    monthly = spark.createDataFrame(series, "month_start date, market_return double, unemployment_change double")
    found = {r.lag_months: (r.n_months, r.correlation) for r in combined.build_market_unemployment_lags(monthly).collect()}
    assert sorted(found) == list(range(13))
    assert found[1] == (3, pytest.approx(-1.0))
    assert found[0] == (2, pytest.approx(-1.0))
    assert found[3] == (1, None) and found[4] == (0, None)


def test_fact_rows_take_the_version_of_their_day(spark):
    days = [dt.date(2019, 12, 31), dt.date(2020, 1, 1), dt.date(2020, 5, 31), dt.date(2020, 6, 1)]
    fact = spark.createDataFrame(
        [("AAA", day, 1.0, 5) for day in days] + [("BBB", days[0], None, None)],
        "symbol string, date date, closing_price double, volume long",
    )
    history = spark.createDataFrame(
        [
            ("AAA", "Rome", "Energy", dt.date(2020, 1, 1), dt.date(2020, 6, 1)),
            ("AAA", "Oslo", None, dt.date(2020, 6, 1), dt.date(9999, 12, 31)),
        ],
        "symbol string, headquarters string, sector string, valid_from date, valid_to date",
    ).selectExpr("*", "'NYQ' AS exchange", "'Oil' AS industry", "7 AS full_time_employees")
    found = combined.build_stock_fact_company_history(fact, history).orderBy("symbol", "date").collect()
    assert [(r.symbol, r.date, r.headquarters, r.sector) for r in found] == [
        ("AAA", days[0], None, None), ("AAA", days[1], "Rome", "Energy"), ("AAA", days[2], "Rome", "Energy"),
        ("AAA", days[3], "Oslo", None), ("BBB", days[0], None, None),
    ]


def test_companies_meet_their_state_by_code(spark):
    companies = rows.profiles(
        spark, [dict(symbol=s, state=state, sector="Energy", market_cap=9) for s, state in (("A", "TX"), ("B", "tx"), ("C", None), ("D", "ON"))]
    )
    codes = spark.createDataFrame([("TX", "48"), ("TX", "48"), ("ON", None), (None, "48")], REGION_CODES)
    labor = rows.labor(
        spark,
        [dict(fips_code="48", state_area="Texas", report_date=d, unemployment_rate=5.125) for d in ("1976-01-01", "1976-01-01", "1976-02-01")],
    )
    found = combined.build_state_company_exposure(companies, codes, labor_rows(labor)).collect()
    assert [tuple(r) for r in found] == [("A", "TX", "Energy", 9, "48", "Texas", Decimal("5.13"))]


@pytest.mark.parametrize("job", ["return_risk_scores", "market_unemployment_lags", "stock_fact_company_history", "state_company_exposure"])
def test_jobs_run_on_whole_tables(spark, small_dir, job):
    assert getattr(combined, job)(spark, small_dir).count() > 0
