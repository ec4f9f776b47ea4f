"""Laws of the versioned tables and the approximate median, checked on the sample tables."""

import math

from pyspark.sql import functions as F

from marketmart.plans import history, sectors
from marketmart.plans.inputs import Inputs
from marketmart.plans.warehouse import build_foreign_key_orphans, build_warehouse_tables
from marketmart.operators import scd2_apply_changes


def test_company_history_tiles_time_with_one_current_version(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    versions = history.build_company_scd2_history(inputs.companies, inputs.updates).collect()
    by_symbol = {}
    for v in versions:
        by_symbol.setdefault(v.symbol, []).append(v)
    assert set(by_symbol) == {r.symbol for r in inputs.companies.select("symbol").collect()}
    assert len({v.version_id for v in versions}) == len(versions)
    for symbol, vs in by_symbol.items():
        vs.sort(key=lambda v: v.valid_from)
        assert sum(v.is_current for v in vs) == 1, symbol
        assert vs[-1].is_current and str(vs[-1].valid_to) == "9999-12-31"
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to == b.valid_from and a.valid_from < b.valid_from
            assert (a.headquarters, a.exchange, a.sector, a.industry, a.full_time_employees) != (
                b.headquarters, b.exchange, b.sector, b.industry, b.full_time_employees
            )


def test_company_history_replay_changes_nothing(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    once = history.build_company_scd2_history(inputs.companies, inputs.updates)
    changes = history._as_dimension_changes(inputs.updates)
    again = scd2_apply_changes(
        once, changes, keys=["symbol"], tracked=list(history.TRACKED), change_date="effective_date",
        version_key="version_id", prefer=["received_at", "update_id"],
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_price_event_versions_reapplied_change_nothing(spark, small_dir):
    raw = Inputs(spark, small_dir).raw_prices
    once = history.build_price_event_scd2_apply(raw)
    from marketmart.operators import scd2_merge_snapshot
    from marketmart.plans.events import build_price_event_dim
    from marketmart import sources

    snapshot = build_price_event_dim(sources.current_prices(raw))
    again = scd2_merge_snapshot(
        once, snapshot, history.EVENT_KEY, history.EVENT_COMPARED, history.CORRECTION_CUTOFF.date(), "event_id"
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    current = once.filter("is_current").groupBy("event_name", "event_date").count()
    assert current.filter("count > 1").count() == 0


def test_approximate_median_lies_in_the_rank_window(spark, medium_dir):
    companies = Inputs(spark, medium_dir).companies
    got = {r.sector: r for r in sectors.build_approx_sector_median_market_cap(companies).collect()}
    caps = {}
    for r in companies.select("sector", "market_cap").collect():
        if r.market_cap is not None:
            caps.setdefault(r.sector, []).append(r.market_cap)
    assert set(got) == set(caps)
    for sector, values in caps.items():
        values.sort()
        n = len(values)
        lo, hi = math.ceil(0.49 * n), math.ceil(0.51 * n)
        allowed = set(values[lo - 1: hi])
        assert got[sector].companies == n and got[sector].approx_median_market_cap in allowed, sector


def test_approximate_median_on_a_large_skewed_group(spark):
    # One sector holds most of the rows; the sketch must still land inside the rank window.
    df = spark.range(200_000).select(
        F.when(F.col("id") % 10 < 7, "hot").otherwise("cold").alias("sector"),
        ((F.col("id") * 7919) % 1_000_003).alias("market_cap"),
    )
    got = {r.sector: r.approx_median_market_cap for r in sectors.build_approx_sector_median_market_cap(df).collect()}
    for sector, value in got.items():
        values = sorted(r.market_cap for r in df.filter(F.col("sector") == sector).collect())
        n = len(values)
        rank_low = sum(1 for v in values if v < value) + 1
        rank_high = sum(1 for v in values if v <= value)
        assert rank_low <= math.ceil(0.51 * n) and rank_high >= math.ceil(0.49 * n)


def test_warehouse_has_no_orphans(spark, small_dir):
    tables = build_warehouse_tables(Inputs(spark, small_dir))
    assert build_foreign_key_orphans(tables).count() == 0
