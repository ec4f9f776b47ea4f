"""The as-of join against a search through all reports (times and values made up for the tests)."""

import datetime as dt
import random

import pytest

from marketmart.operators import asof_join
from marketmart.plans.states import build_fact_unemployment_asof, company_states
from marketmart.sources import labor_rows
from tests.rows import labor, profiles

START = dt.date(2019, 11, 1)


def day(n):
    return START + dt.timedelta(days=n)


@pytest.mark.parametrize("period", ["week", "month", "year"])
def test_each_row_gets_the_latest_earlier_report(spark, period):
    draw = random.Random(period)
    reports = {(key, day(draw.randrange(900))): draw.choice([None, 1, 2, 3]) for key in "abc" for _ in range(12)}
    rows = [(draw.choice(["a", "b", "c", "never reported", None]), day(draw.randrange(-50, 1200)), i) for i in range(400)]
    rows += [("a", None, 400)] + [("b", day(500), i) for i in range(401, 480)]  # one busy day
    right = spark.createDataFrame([(k, at, v) for (k, at), v in reports.items()] + [(None, day(3), 9)], "area string, seen date, value int")
    left = spark.createDataFrame(rows, "area string, at date, id int")
    found = asof_join(left, right, "area", "at", "seen", ["value"], period)
    assert found.columns == ["area", "at", "id", "seen", "value"]

    def latest(key, at):
        seen = max((t for k, t in reports if at and k == key and t <= at), default=None)
        return seen, reports.get((key, seen))

    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == [(key, at, i, *latest(key, at)) for key, at, i in rows]


def test_empty_sides(spark):
    left = spark.createDataFrame([("a", day(0))], "area string, at date")
    right = spark.createDataFrame([], "area string, seen date, value int")
    assert asof_join(left, right, "area", "at", "seen", ["value"]).collect() == [("a", day(0), None, None)]
    assert asof_join(left.filter("false"), right, "area", "at", "seen", ["value"]).isEmpty()


def test_fact_takes_the_mean_of_revised_rates_and_skips_unknown_ones(spark):
    companies = profiles(spark, [{"symbol": "HERE", "state": "QA"}, {"symbol": "ABROAD", "state": "QB"}, {"symbol": "LOST", "state": "qa"}])
    codes = spark.createDataFrame([("QA", "07"), ("QB", None)], "region_code string, state_fips string")
    reports = labor(
        spark,
        [{"fips_code": "07", "report_date": "2020-01-01", "unemployment_rate": r} for r in (4.0, 4.0, 4.25, None)]
        + [{"fips_code": "07", "report_date": "2020-02-01", "unemployment_rate": float("nan")}]
        + [{"fips_code": "07", "report_date": "3/1/2020", "unemployment_rate": 9.0}],
    )
    fact = spark.createDataFrame(
        [(s, dt.date(2020, 3, 2), 1.0, 0.5, 10) for s in ("HERE", "ABROAD", "LOST")] + [("HERE", dt.date(2019, 12, 31), 1.0, 0.5, 10)],
        "symbol string, date date, closing_price double, price_change_pct double, volume long",
    )
    found = build_fact_unemployment_asof(fact, company_states(companies, codes), labor_rows(reports)).collect()
    assert {(r.symbol, r.date.year): (r.rate_date, r.unemployment_rate and float(r.unemployment_rate)) for r in found} == {
        ("HERE", 2020): (dt.date(2020, 1, 1), 4.13),
        ("HERE", 2019): (None, None),
        ("ABROAD", 2020): (None, None),
        ("LOST", 2020): (None, None),
    }
