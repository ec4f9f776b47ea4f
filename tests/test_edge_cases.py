"""Thresholds, NULLs, zeros and ties on small hand-made tables (all values made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketmart import sources
from marketmart.plans import events, facts, hierarchy, labor, sectors
from tests import rows

PRICE_ROWS = [
    ("AAA", "2020-01-02", 100.0, 106.0, 1000),
    ("AAA", "2020-01-03", 100.0, 105.0, 3000),
    ("AAA", "2020-01-06", 200.0, 201.0, 2000),
    ("AAA", "2020-01-07", None, 150.0, 4000),
    ("BBB", "2020-01-02", 50.0, 45.0, 0),
    ("CCC", "1999-12-31", 10.0, 10.125, 500),
    ("CCC", "2020-01-02", 0.0, 1.0, 100),
    ("ZZZ", "2020-01-02", 10.0, 11.0, 100),
]


@pytest.fixture()
def price_case(spark):
    raw = rows.prices(
        spark, [dict(symbol=s, trade_date=d, open=o, close=c, volume=v) for s, d, o, c, v in PRICE_ROWS]
    )
    companies = rows.profiles(
        spark,
        [
            dict(symbol="AAA", long_name="aaa corp", sector="Technology"),
            dict(symbol="BBB", long_name="bbb corp", sector="Energy"),
            dict(symbol="CCC", long_name="ccc corp", sector="Energy"),
        ],
    )
    return sources.current_prices(raw), companies


def test_event_thresholds(price_case):
    prices, _ = price_case
    got = {(r.event_name, str(r.event_date)): r.impact for r in events.build_price_event_dim(prices).collect()}
    assert got == {
        ("AAA", "2020-01-02"): "High Impact",
        ("AAA", "2020-01-03"): "Moderate Impact",
        ("BBB", "2020-01-02"): "High Impact",
        ("CCC", "1999-12-31"): "Moderate Impact",
        ("ZZZ", "2020-01-02"): "High Impact",
    }


def test_fact_rows_and_percent_change(price_case):
    prices, companies = price_case
    fact = facts.build_price_fact(facts.build_stock_performance_fact(prices, companies))
    got = {(r.symbol, str(r.date)): r for r in fact.collect()}
    assert set(got) == {
        ("AAA", "2020-01-02"), ("AAA", "2020-01-03"), ("AAA", "2020-01-06"), ("AAA", "2020-01-07"),
        ("BBB", "2020-01-02"), ("CCC", "2020-01-02"),
    }
    assert [got[("AAA", d)].price_change_pct for d in ("2020-01-02", "2020-01-03", "2020-01-06", "2020-01-07")] == [
        6.0, 5.0, 0.5, None
    ]
    assert got[("BBB", "2020-01-02")].price_change_pct == -10.0
    assert got[("CCC", "2020-01-02")].price_change_pct is None
    assert got[("AAA", "2020-01-02")].long_name == "Aaa Corp"
    assert sorted(r.fact_id for r in got.values()) == [1, 2, 3, 4, 5, 6]
    assert got[("AAA", "2020-01-02")].fact_id == 1  # by date, then symbol
    by_symbol = {s: (r.average_daily_volume, r.vwap) for (s, _), r in got.items()}
    assert by_symbol["AAA"] == (2500, 80.0)
    assert by_symbol["BBB"] == (0, None)
    assert by_symbol["CCC"] == (100, 0.0)


def test_volatility_levels(price_case):
    prices, companies = price_case
    got = {r.symbol: r for r in events.build_risk_factor_dim(prices, companies).collect()}
    assert got["AAA"].volatility == pytest.approx(0.018831, abs=1e-6) and got["AAA"].risk_level == "Moderate"
    assert got["BBB"].volatility is None and got["BBB"].risk_level == "Low"
    assert got["CCC"].volatility == pytest.approx(0.111230, abs=1e-6) and got["CCC"].risk_level == "High"
    assert got["ZZZ"].related_sector is None and got["ZZZ"].risk_level == "Low"


def test_dropped_rows_reasons(price_case):
    prices, companies = price_case
    got = {(r.symbol, str(r.trade_date)): r.reason for r in facts.build_dropped_price_rows(prices, companies).collect()}
    assert got == {("CCC", "1999-12-31"): "outside_calendar", ("ZZZ", "2020-01-02"): "unknown_symbol"}


def test_constant_volume_gives_null_correlation(spark):
    fact = spark.createDataFrame(
        [("A", 100, 1.0), ("A", 100, 2.0), ("A", 100, 3.0), ("B", 1, 1.0)],
        "symbol string, volume long, price_change_pct double",
    )
    got = {r.symbol: r for r in facts.build_price_volume_relationship(fact).collect()}
    assert (got["A"].n_rows, got["A"].corr_signed, got["A"].corr_abs) == (3, None, None)
    assert (got["B"].n_rows, got["B"].corr_signed) == (1, None)


def test_latest_record_wins_and_copies_collapse(spark):
    later = dt.datetime(2024, 6, 2)
    raw = rows.prices(
        spark,
        [
            dict(symbol="A", trade_date="2024-05-31", open=1.0, close=2.0, volume=5),
            dict(symbol="A", trade_date="2024-05-31", open=1.0, close=2.0, volume=5),
            dict(symbol="A", trade_date="2024-05-31", open=1.5, close=float("nan"), volume=-3, ingested_at=later),
            dict(symbol="A", trade_date="31-05-2024", open=9.0, close=9.0, volume=1),
        ],
    )
    out = sources.current_prices(raw).collect()
    assert len(out) == 1 and (out[0].open, out[0].close, out[0].volume) == (1.5, None, None)
    assert sources.price_quarantine(raw).count() == 1


def test_state_averages_round_half_up(spark):
    lab = rows.labor(
        spark,
        [
            dict(fips_code="01", state_area="S", report_date="2020-01-01", labor_force=1000, unemployment_rate=5.0),
            dict(fips_code="01", state_area="S", report_date="2020-02-01", labor_force=1001, unemployment_rate=5.25),
            dict(fips_code="02", state_area=None, report_date="3/1/2020", labor_force=7, unemployment_rate=1.0),
        ],
    )
    out = labor.build_state_labor_averages(sources.labor_rows(lab)).collect()
    named = [r for r in out if r.state_name == "S"]
    assert {(r.avg_labor_force, float(r.avg_unemployment_rate)) for r in named} == {(1001, 5.13)}
    unnamed = [r for r in out if r.state_name is None][0]
    assert unnamed.avg_labor_force is None and unnamed.report_date is None


def test_median_and_top_five(spark):
    companies = rows.profiles(
        spark,
        [dict(symbol=f"S{i}", sector="Tech", market_cap=c) for i, c in enumerate([1, 2, 4, 9, None])],
    )
    assert sectors.build_sector_stats(companies).first().median_market_cap == 3.0
    seven = rows.profiles(
        spark,
        [
            dict(symbol=s, sector="Tech", market_cap=c)
            for s, c in [("A", 90), ("B", 80), ("C", 70), ("D", 60), ("F", 50), ("E", 50), ("N", None)]
        ],
    )
    top = sectors.build_sector_top_companies(seven).orderBy("rn").collect()
    assert [r.symbol for r in top] == ["A", "B", "C", "D", "E"]


def test_impact_tiers(spark):
    summary = spark.createDataFrame(
        [(f"S{i}", cap) for i, cap in enumerate([1e12 + 1, 1e12, 1e11, 1e11 - 1, None])],
        "sector_name string, average_market_cap double",
    ).select(
        "sector_name",
        F.lit(None).cast("string").alias("key_companies"),
        "average_market_cap",
        F.lit(None).cast("double").alias("average_ebitda"),
        F.lit(1).cast("long").alias("companies_in_sector"),
        *[F.lit(None).cast("string").alias(c) for c in
          ["sector_code", "primary_industries", "regulatory_body", "economic_impact", "employment_impact"]],
    )
    got = [r.sector_impact for r in sectors.build_economic_sector_dim(summary).orderBy("sector_name").collect()]
    assert got == ["High Impact", "Medium Impact", "Medium Impact", "Low Impact", "Low Impact"]


def test_exchange_reload_adds_nothing(spark):
    companies = rows.profiles(
        spark, [dict(symbol="A", exchange="NYQ", market_cap=5), dict(symbol="B", exchange="NYQ", market_cap=9)]
    )
    first = sectors.build_exchange_dim(companies)
    again = sectors.build_exchange_dim(companies, existing=first)
    assert [(r.exchange_id, r.exchange_code, r.market_cap) for r in again.collect()] == [(1, "NYQ_Code", 9)]


def test_industry_under_two_sectors_and_link_passes(spark):
    companies = rows.profiles(
        spark,
        [
            dict(symbol="A", long_name=" acme inc. ", sector="Zeta", industry="Tools - Hand"),
            dict(symbol="B", long_name="Beta Co", sector="Alpha", industry="Tools - Hand"),
            dict(symbol="C", long_name="Gamma Co", sector="Alpha", industry=None),
        ],
    )
    h = hierarchy.build_hierarchy(companies)
    assert [(r.industry_name, r.sector_id) for r in h["industry_dim"].collect()] == [("Tools - Hand", 1)]
    exact = {r.symbol: r.industry_id for r in h["link_industries_exact"].collect()}
    final = {r.symbol: r.industry_id for r in h["link_industries_normalized"].collect()}
    assert exact == {"A": None, "B": 1, "C": None}
    assert final == {"A": 1, "B": 1, "C": None}
    unmatched = [r.industry for r in hierarchy.build_unmatched_industries(companies, h["industry_dim"]).collect()]
    assert unmatched == [None]


def test_unemployment_fact_month_and_fanout(spark):
    companies = rows.profiles(
        spark,
        [dict(symbol="NY", city="New York", market_cap=10, sector="S"), dict(symbol="AU", city="Austin")],
    )
    lab = sources.labor_rows(
        rows.labor(
            spark,
            [
                dict(fips_code="36", state_area="New York", report_date=f"1976-0{m}-01", unemployment_rate=5.0 + m)
                for m in (1, 2, 3)
            ],
        )
    )
    company_dim = hierarchy.build_company_dim(companies)
    location_dim = labor.build_location_dim(lab)
    month = labor.build_company_unemployment_fact(companies, company_dim, location_dim).collect()
    fanout = labor.build_company_unemployment_fact(companies, company_dim, location_dim, same_month=False).collect()
    assert [(r.symbol, float(r.unemployment_rate)) for r in month] == [("NY", 6.0)]
    assert len(fanout) == 3 and {float(r.unemployment_rate) for r in fanout} == {6.0}
    assert len({r.state_id for r in fanout}) == 3


def test_growth_buckets(spark):
    fact = spark.createDataFrame(
        [(5.04, 0.10), (5.05, 0.20), (5.14, 0.25)], "r double, g double"
    ).select(F.col("r").cast("decimal(5,2)").alias("unemployment_rate"), F.col("g").cast("decimal(5,2)").alias("revenue_growth"))
    out = [(float(r[0]), float(r[1])) for r in labor.build_growth_by_unemployment_bucket(fact).collect()]
    assert out == [(5.1, 0.23), (5.0, 0.10)]


def test_monthly_volume_beside_unemployment(spark):
    fact = spark.createDataFrame(
        [(dt.date(2020, 1, 2), 10), (dt.date(2020, 1, 3), None), (dt.date(2020, 2, 3), 5)], "date date, volume long"
    )
    lab = sources.labor_rows(
        rows.labor(
            spark,
            [
                dict(fips_code="01", state_area="A", report_date="2020-01-01", unemployment_rate=4.0),
                dict(fips_code="02", state_area="B", report_date="2020-01-01", unemployment_rate=6.0),
                dict(fips_code="02", state_area="B", report_date="2020-01-01", unemployment_rate=None),
                dict(fips_code="03", state_area="C", report_date="1/1/2020", unemployment_rate=9.0),
            ],
        )
    )
    got = {r.month_start: r for r in labor.build_monthly_volume_vs_unemployment(fact, lab).collect()}
    jan, feb = got[dt.date(2020, 1, 1)], got[dt.date(2020, 2, 1)]
    assert (jan.total_volume, jan.ticker_days, jan.mean_unemployment_rate, jan.reporting_areas) == (10, 2, 5.0, 2)
    assert (feb.total_volume, feb.mean_unemployment_rate, feb.reporting_areas) == (5, None, 0)


def test_lower_event_threshold_exposes_low_impact(price_case):
    prices, _ = price_case
    got = {
        (r.event_name, str(r.event_date)): r.impact
        for r in events.build_price_event_dim(prices, min_move=0.001).collect()
    }
    assert got[("AAA", "2020-01-06")] == "Low Impact"  # exactly 0.5%: below Moderate
    assert got[("AAA", "2020-01-03")] == "Moderate Impact"


def test_constraint_audit_on_built_tables(spark, small_dir):
    from marketmart.plans.inputs import Inputs
    from marketmart.plans.warehouse import build_constraint_audit, build_warehouse_tables

    audit = build_constraint_audit(build_warehouse_tables(Inputs(spark, small_dir))).collect()
    assert all(r.constraint_type != "primary_key" for r in audit)
    assert all(r.violating_rows > 0 for r in audit)
    assert {r.table_name for r in audit} <= {"exchange_dim", "economic_sector_dim", "location_dim", "risk_factor_dim",
                                             "price_event_dim", "state_labor_dim", "company_unemployment_fact",
                                             "sector_dim", "industry_dim", "time_dim", "company_dim",
                                             "stock_performance_fact"}


def test_sector_leader_summary_orders_names_and_picks_regulator(spark):
    companies = rows.profiles(
        spark,
        [
            dict(symbol="TB", short_name="beta", sector="Technology", market_cap=200, ebitda=10),
            dict(symbol="TA", short_name="alpha", sector="Technology", market_cap=300, ebitda=None),
            dict(symbol="TC", short_name=None, sector="Technology", market_cap=100, ebitda=30),
            dict(symbol="HX", short_name="hx", sector="Healthcare", market_cap=5, ebitda=1),
            dict(symbol="EX", short_name="ex", sector="Energy", market_cap=None, ebitda=None),
        ],
    )
    got = {r.sector_name: r for r in sectors.build_sector_leader_summary(sectors.build_sector_top_companies(companies)).collect()}
    tech = got["Technology"]
    assert tech.key_companies == "alpha, beta"
    assert (tech.average_market_cap, tech.average_ebitda, tech.companies_in_sector) == (200.0, 20.0, 3)
    assert tech.sector_code == "SC-Tec-TA"
    assert tech.regulatory_body == "Federal Communications Commission (FCC)"
    assert got["Healthcare"].regulatory_body == "Food and Drug Administration (FDA)"
    assert got["Energy"].regulatory_body == "Generic Regulatory Body"
    assert got["Energy"].average_market_cap is None
