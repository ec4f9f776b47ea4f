"""Physical plans stay JVM-side, avoid cartesian products and push scans down."""

import pytest

from marketmart.plans import events, facts, labor, sectors
from marketmart.plans.inputs import Inputs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def inputs(spark, small_dir):
    return Inputs(spark, small_dir)


def test_no_python_and_no_cartesian_product(inputs):
    frames = [
        facts.build_price_fact(facts.build_stock_performance_fact(inputs.prices, inputs.companies)),
        events.build_price_event_dim(inputs.prices),
        events.build_risk_factor_dim(inputs.prices, inputs.companies),
        labor.build_company_unemployment_fact(
            inputs.companies,
            inputs.companies.select("symbol").withColumn("company_id", inputs.companies.symbol.isNull().cast("long")),
            labor.build_location_dim(inputs.labor),
            same_month=False,
        ),
    ]
    for df in frames:
        text = plan(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in text


def test_price_scan_reads_only_needed_columns(inputs):
    text = plan(inputs.prices_with("open", "close"))
    scan = [line for line in text.splitlines() if "stock_prices.parquet" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "source_file" not in read_schema and "high" not in read_schema and "volume" not in read_schema


def test_top_companies_are_cut_before_the_shuffle(inputs):
    text = plan(sectors.build_sector_top_companies(inputs.companies))
    assert "WindowGroupLimit" in text


def test_latest_record_is_reduced_map_side(inputs):
    text = plan(inputs.prices)
    assert "partial_max" in text


def test_event_texts_are_added_after_the_shuffle(inputs):
    above, found, _ = plan(events.build_price_event_dim(inputs.prices_with("open", "close"))).partition(events.EVENT_TYPE)
    assert found and "Exchange" not in above
