"""Jobs store what their purpose names, each run in a folder of its own."""

import os

import pytest

from marketmart.plans import feeds, warehouse
from marketmart.plans.inputs import Inputs
from marketmart.store import OUTPUT_DIR_SETTING, TableStore


@pytest.fixture()
def output_root(spark, scratch):
    before = spark.conf.get(OUTPUT_DIR_SETTING, None)
    spark.conf.set(OUTPUT_DIR_SETTING, scratch)
    yield scratch
    if before is None:
        spark.conf.unset(OUTPUT_DIR_SETTING)
    else:
        spark.conf.set(OUTPUT_DIR_SETTING, before)


def _run_dirs(root, job):
    base = os.path.join(root, "marketmart", job)
    return [os.path.join(base, d) for d in sorted(os.listdir(base))]


def test_warehouse_build_writes_every_table(spark, small_dir, output_root):
    counts = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, small_dir).collect()}
    assert set(counts) == set(warehouse.WAREHOUSE_TABLES)
    (run,) = _run_dirs(output_root, "build_warehouse")
    for table in warehouse.WAREHOUSE_TABLES:
        assert os.path.isdir(os.path.join(run, table)), table
        assert spark.read.parquet(os.path.join(run, table)).count() == counts[table]
    years = [d for d in os.listdir(os.path.join(run, "stock_performance_fact")) if d.startswith("year=")]
    assert years and all(2000 <= int(d.split("=")[1]) <= 2030 for d in years)
    assert counts["time_dim"] == 11323


def test_warehouse_stores_of_the_prices_what_its_tables_use(spark, small_dir, output_root):
    store = TableStore.for_job(spark, "narrow")
    warehouse.build_warehouse_tables(Inputs(spark, small_dir), store, tables=["stock_performance_fact"])
    prices = spark.read.parquet(store.path("current_prices"))
    assert prices.columns == ["symbol", "trade_date", "open", "close", "volume"]
    assert os.listdir(os.path.join(output_root, "marketmart")) == ["narrow"]  # no further copy of the fact


def test_price_load_is_partitioned_and_repeatable(spark, small_dir, output_root):
    first = sorted(map(tuple, feeds.load_stock_prices(spark, small_dir).collect()))
    second = sorted(map(tuple, feeds.load_stock_prices(spark, small_dir).collect()))
    assert first == second
    runs = _run_dirs(output_root, "load_stock_prices")
    assert len(runs) == 2  # a rerun writes beside the first run, never over it
    parts = os.listdir(os.path.join(runs[0], "prices"))
    assert any(p.startswith("trade_year=") for p in parts)
    assert os.path.isdir(os.path.join(runs[0], "price_quarantine"))


def test_profiles_with_other_types_fail_instead_of_loading(spark, scratch):
    from marketmart.sources import SchemaMismatchError, read_company_profiles
    from tests import rows

    good = rows.profiles(spark, [dict(symbol="AAA", market_cap=5)])
    bad = good.withColumn("market_cap", good.market_cap.cast("string"))
    missing = good.drop("current_price")
    for name, df in (("bad", bad), ("missing", missing)):
        path = os.path.join(scratch, name)
        df.write.parquet(path)
        with pytest.raises(SchemaMismatchError):
            read_company_profiles(spark, path)
    ok_path = os.path.join(scratch, "good")
    good.write.parquet(ok_path)
    assert read_company_profiles(spark, ok_path).count() == 1
