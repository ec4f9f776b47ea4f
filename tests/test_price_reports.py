"""Sector volume, daily returns and repeated deliveries on small tables (all values made up)."""

import datetime as dt
import os

import pytest

from marketmart.plans import facts, feeds, warehouse
from marketmart.sources import SchemaMismatchError, current_prices
from tests import rows


def feed(spark, records):
    return rows.prices(spark, [dict(symbol=s, trade_date=d, close=c, volume=v) for s, d, c, v in records])


def test_months_are_ranked_within_their_sector(spark):
    companies = rows.profiles(
        spark, [dict(symbol="AAA", sector="Energy"), dict(symbol="BBB", sector="Energy"), dict(symbol="CCC", sector=None)]
    )
    raw = feed(
        spark,
        [
            ("AAA", "2020-01-02", 1.0, 10), ("BBB", "2020-01-03", 1.0, 5), ("AAA", "2020-02-03", 1.0, 15),
            ("AAA", "2020-03-02", 1.0, 40), ("AAA", "2020-04-01", 1.0, None), ("CCC", "2020-01-02", 1.0, 7),
            ("ZZZ", "2020-01-02", 1.0, 900),
        ],
    )
    found = facts.build_sector_monthly_volume(facts.fact_rows(current_prices(raw), companies), companies)
    assert {(r.sector, r.month_start.month): (r.total_volume, r.volume_rank) for r in found.collect()} == {
        ("Energy", 1): (15, 2), ("Energy", 2): (15, 2), ("Energy", 3): (40, 1), ("Energy", 4): (None, 4), (None, 1): (7, 1),
    }


def test_returns_skip_days_without_a_close(spark):
    raw = feed(
        spark,
        [
            ("AAA", "2020-01-02", 100.0, 1), ("AAA", "2020-01-03", None, 1), ("AAA", "2020-01-06", 110.0, 1),
            ("AAA", "2020-01-07", 0.0, 1), ("AAA", "2020-01-08", 5.0, 1), ("BBB", "2020-01-08", 5.0, 1),
        ],
    )
    found = facts.build_symbol_daily_returns(current_prices(raw)).collect()
    assert {(r.symbol, r.trade_date.day): (r.previous_close, r.daily_return and round(r.daily_return, 9)) for r in found} == {
        ("AAA", 2): (None, None), ("AAA", 3): (100.0, None), ("AAA", 6): (100.0, 0.1),
        ("AAA", 7): (110.0, -1.0), ("AAA", 8): (0.0, None), ("BBB", 8): (None, None),
    }


def test_a_value_that_becomes_unknown_is_a_revision(spark):
    def record(symbol, hour, **values):
        return dict(symbol=symbol, trade_date="2020-01-02", ingested_at=dt.datetime(2020, 1, 3, hour), **values)

    raw = rows.prices(
        spark,
        [
            record("AAA", 1, close=1.0), record("AAA", 2, close=None), record("BBB", 1, close=1.0), record("BBB", 2, close=1.0),
            record("CCC", 1, volume=3), record("CCC", 1, volume=3), record("DDD", 1, open=2.0), record("DDD", 2, open=3.0),
        ],
    )
    found = {r.symbol: (r.raw_rows, r.versions, r.revised) for r in feeds.build_price_feed_duplicates(raw).collect()}
    assert found == {"AAA": (2, 2, True), "BBB": (2, 2, False), "CCC": (2, 1, False), "DDD": (2, 2, True)}


@pytest.mark.parametrize("change", ["missing column", "other type"])
def test_one_file_with_another_schema_fails_the_load(spark, scratch, change):
    path = os.path.join(scratch, "company_profiles.parquet")
    good = rows.profiles(spark, [dict(symbol="AAA", market_cap=5)]).coalesce(1)
    other = good.drop("current_price") if change == "missing column" else good.withColumn("market_cap", good.market_cap.cast("string"))
    good.write.parquet(path)
    assert feeds.load_company_profiles(spark, scratch).count() == 1
    other.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        feeds.load_company_profiles(spark, scratch)


def test_references_are_audited_without_a_price_feed(spark, small_dir, scratch):
    for table in ("company_profiles", "labor_stats"):
        os.symlink(f"{small_dir}/{table}.parquet", os.path.join(scratch, f"{table}.parquet"))
    assert warehouse.foreign_key_orphans(spark, scratch).columns == ["fk_name", "child_key", "orphan_value"]


def test_partitioned_tables_have_few_files(spark, small_dir, scratch):
    from marketmart.store import TableStore

    many = spark.range(0, 4000, 1, 16).selectExpr("id", "id % 4 AS year")
    TableStore(spark, scratch).write(many, "rows", {"part": "year"})
    files = [f for _, _, names in os.walk(os.path.join(scratch, "rows")) for f in names if f.endswith(".parquet")]
    assert len(files) == 4
