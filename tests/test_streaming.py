"""The streamed feed, cut into many arrival files and stopped part-way, ends where a batch build ends.

The arrival files are made up for the test: the feed table is split by ``ingested_at`` into
consecutive files, as a landing folder would receive it.
"""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketmart.plans import events, facts, months
from marketmart.plans.inputs import Inputs
from marketmart.sources.schemas import STOCK_PRICES
from marketmart.streaming import PriceFeedPipeline, jobs, read_feed_stream
from tests.compare import diff_rows

PIECES = 6
KEPT = ("current_prices", "events", "month_partials", "volatility_episodes", "vwap", "monthly_volume")


def _land(spark, source_dir, landing, first, last):
    """Write arrival files ``first`` .. ``last - 1`` of the feed into ``landing``."""
    raw = Inputs(spark, source_dir).raw_prices
    piece = F.ntile(PIECES).over(Window.orderBy("ingested_at", "symbol", "trade_date")) - 1
    numbered = raw.withColumn("_piece", piece)
    for i in range(first, last):
        target = os.path.join(landing, f"part-{i:03d}")
        numbered.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                shutil.move(os.path.join(target, name), os.path.join(landing, f"feed-{i:03d}.parquet"))


def _rows(df, drop=()):
    return [tuple(r) for r in df.drop(*drop).collect()]


def test_stream_with_restart_equals_batch(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    inputs = Inputs(spark, small_dir)
    root = os.path.join(scratch, "pipeline")

    _land(spark, small_dir, landing, 0, PIECES // 2)
    first = PriceFeedPipeline(spark, root, inputs.companies)
    first.run_available(read_feed_stream(spark, landing, "feed-*.parquet", max_files_per_trigger=1))
    # Stopped; more files arrive; a new pipeline object resumes from the same checkpoints.
    _land(spark, small_dir, landing, PIECES // 2, PIECES)
    second = PriceFeedPipeline(spark, root, inputs.companies)
    second.run_available(read_feed_stream(spark, landing, "feed-*.parquet", max_files_per_trigger=1))

    batches = spark.read.parquet(os.path.join(root, "current_prices")).select("batch_id").distinct().count()
    assert batches == PIECES

    assert not diff_rows(_rows(second.current_prices()), _rows(inputs.prices))
    assert not diff_rows(_rows(second.events()), _rows(events.build_price_event_dim(inputs.prices)))
    fact = facts.fact_rows(inputs.prices, inputs.companies)
    assert not diff_rows(_rows(second.vwap()), _rows(facts.build_vwap_by_symbol(fact)))
    volumes = facts.build_peak_trading_volume(fact).filter("grain = 'month'").select(
        F.col("period_start").alias("month_start"), "total_volume", "max_volume"
    )
    assert not diff_rows(_rows(second.monthly_volume()), _rows(volumes))
    partials = months.build_ticker_month_partials(fact)
    assert not diff_rows(_rows(second.month_partials()), _rows(partials))
    episodes = months.build_volatility_episodes(months.build_month_runs(inputs.prices))
    assert not diff_rows(_rows(second.volatility_episodes()), _rows(episodes))
    batch_fact = facts.build_price_fact(facts.build_stock_performance_fact(inputs.prices, inputs.companies))
    streamed = second.fact()
    assert not diff_rows(_rows(streamed, ["fact_id"]), _rows(batch_fact, ["fact_id"]))
    assert streamed.select("fact_id").distinct().count() == streamed.count()
    quarantined = second.quarantine().count()
    assert quarantined == Inputs(spark, small_dir).raw_prices.count() - Inputs(spark, small_dir).raw_prices.filter(
        F.col("trade_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date(F.col("trade_date"), "yyyy-MM-dd").isNotNull()
    ).count()


def test_replayed_batch_changes_nothing(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    pipeline = PriceFeedPipeline(spark, os.path.join(scratch, "replay"), inputs.companies)
    latest = inputs.prices.select(
        "symbol", "trade_date", "ingested_at", "open", "high", "low", "close", "adj_close", "volume"
    )
    early, late = latest.filter("trade_date < '2012-01-01'"), latest.filter("trade_date >= '2012-01-01'")
    pipeline.process_batch(early, 0)
    pipeline.process_batch(late, 1)
    before = {name: _rows(getattr(pipeline, name)()) for name in KEPT}
    pipeline.process_batch(late, 1)  # the same batch again, as after a crash before its commit
    for name, rows_before in before.items():
        assert not diff_rows(_rows(getattr(pipeline, name)()), rows_before), name


def test_batch_writes_one_file_for_each_small_month(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    pipeline = PriceFeedPipeline(spark, os.path.join(scratch, "files"), inputs.companies, outputs=[])
    pipeline.process_batch(inputs.prices.repartition(6), 0)
    log = spark.read.parquet(os.path.join(pipeline.root, "current_prices"))
    assert len(log.inputFiles()) == log.select("trade_month").distinct().count()


def test_months_of_a_batch_are_shuffled_once(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    pipeline = PriceFeedPipeline(spark, os.path.join(scratch, "once"), inputs.companies, outputs=[])
    pipeline.process_batch(inputs.prices, 0)
    runs = months.build_month_runs(pipeline._touched_months(inputs.prices, 0, ["open", "close"]))
    plan = runs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not diff_rows(_rows(runs), _rows(months.build_month_runs(inputs.prices)))


def test_job_stores_only_the_price_columns_that_it_uses(spark, small_dir):
    pipeline = jobs.run_pipeline(spark, small_dir, "narrow_test", ["month_runs"])
    assert pipeline.current_prices().columns == ["symbol", "trade_date", "open", "close", "ingested_at"]
    assert not {"high", "low", "volume"} & set(spark.read.parquet(f"{pipeline.root}/current_prices").columns)


def test_stream_reads_only_the_columns_that_it_keeps(spark, small_dir, monkeypatch):
    seen = []
    process = PriceFeedPipeline.process_batch

    def watch(self, batch, batch_id):
        seen.append(batch.columns)
        process(self, batch, batch_id)

    monkeypatch.setattr(PriceFeedPipeline, "process_batch", watch)
    jobs.run_pipeline(spark, small_dir, "narrow_stream_test", ["month_partials"])
    assert seen == [["symbol", "trade_date", "ingested_at", "open", "volume"]]


def _feed_row(symbol, day, price, volume, arrived):
    moment = dt.datetime(2024, 1, arrived)
    return (symbol, day, price, price, price, price, price, volume, moment, "made-up-file")


def _write_feed(spark, folder, name, rows):
    frame = spark.createDataFrame(rows, STOCK_PRICES).coalesce(1)
    frame.write.parquet(os.path.join(folder, f"{name}-parts"))
    part = next(n for n in os.listdir(os.path.join(folder, f"{name}-parts")) if n.endswith(".parquet"))
    shutil.move(os.path.join(folder, f"{name}-parts", part), os.path.join(folder, f"{name}.parquet"))


def test_vwap_keeps_tiny_and_huge_prices_through_corrections(spark, small_dir, scratch):
    """Made-up prices: one far below a millionth, one above a trillion that a later file corrects."""
    companies = Inputs(spark, small_dir).companies
    a, b = [r.symbol for r in companies.select("symbol").orderBy("symbol").limit(2).collect()]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    pipeline = PriceFeedPipeline(spark, os.path.join(scratch, "vwap"), companies, outputs=["month_partials"])
    assert pipeline.vwap().count() == 0
    _write_feed(spark, landing, "one", [_feed_row(a, "2020-01-02", 0.0000004, 10, 1), _feed_row(b, "2020-01-02", 2e12, 10, 1)])
    pipeline.run_available(read_feed_stream(spark, landing, "*.parquet"))
    assert {r.symbol: r.vwap for r in pipeline.vwap().collect()} == {a: 0.0000004, b: 2e12}
    _write_feed(spark, landing, "two", [_feed_row(b, "2020-01-02", 3.0, 10, 2), _feed_row(b, "2020-01-03", 6.0, 20, 2)])
    pipeline.run_available(read_feed_stream(spark, landing, "*.parquet"))
    assert {r.symbol: r.vwap for r in pipeline.vwap().collect()} == {a: 0.0000004, b: 5.0}


def _copy_tables(source_dir, folder, but="stock_prices"):
    """The raw tables of ``source_dir`` except one, in a new folder."""
    os.makedirs(folder)
    for name in os.listdir(source_dir):
        if name != f"{but}.parquet":
            os.symlink(os.path.join(source_dir, name), os.path.join(folder, name))


def _streamed_equals_batch(spark, folder):
    assert not diff_rows(_rows(jobs.incremental_price_load(spark, folder)), _rows(Inputs(spark, folder).prices))


def test_feed_that_is_a_folder_gets_more_files(spark, small_dir, scratch):
    folder = os.path.join(scratch, "tables")
    _copy_tables(small_dir, folder)
    raw = Inputs(spark, small_dir).raw_prices
    recent = F.col("ingested_at") >= F.lit("2015-01-01").cast("timestamp")
    raw.filter(~recent).repartition(3).write.parquet(f"{folder}/stock_prices.parquet")
    _streamed_equals_batch(spark, folder)
    raw.filter(recent).repartition(2).write.mode("append").parquet(f"{folder}/stock_prices.parquet")
    _streamed_equals_batch(spark, folder)
    assert Inputs(spark, folder).prices.count() == Inputs(spark, small_dir).prices.count()


def test_replaced_feed_file_starts_a_new_state(spark, small_dir, scratch):
    folder = os.path.join(scratch, "tables")
    _copy_tables(small_dir, folder)
    raw = Inputs(spark, small_dir).raw_prices
    for name, rows in {"first": raw.filter("symbol < 'M'"), "second": raw.filter("symbol > 'C'")}.items():
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(n for n in os.listdir(f"{scratch}/{name}") if n.endswith(".parquet"))
        shutil.copy(f"{scratch}/{name}/{part}", f"{folder}/stock_prices.parquet")
        _streamed_equals_batch(spark, folder)


def test_second_run_of_a_job_processes_nothing_again(spark, small_dir):
    first = jobs.run_pipeline(spark, small_dir, "resume_test")
    batches = spark.read.parquet(f"{first.root}/current_prices").count()
    again = jobs.run_pipeline(spark, small_dir, "resume_test")
    assert again.root == first.root
    assert spark.read.parquet(f"{again.root}/current_prices").count() == batches
