"""Jobs of ``(spark, source_dir)`` that consume the raw price feed as a stream.

All runs of a job over the same source share one folder under the session's output root, which
holds its checkpoints and logs. A run processes the files that arrived since the last one
(``availableNow``), however that ended, and then reads the maintained table. One run per job and
source may be active at a time.

The feed is a folder to which files are added, or a single file. A stream never reads a file
twice, so it can't follow one that is replaced. The job keeps a list of the files it has read, and
if one of them has changed or is gone, it starts afresh with a new state.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.plans.inputs import Inputs
from marketmart.sources import table_path
from marketmart.store import lasting_dir
from marketmart.streaming.price_feed import OUTPUTS, PriceFeedPipeline, has_table, read_feed_stream

FILE = ["path", "modificationTime", "length"]


def feed_files(spark: SparkSession, path: str) -> DataFrame:
    """path, modificationTime and length of each file of a feed, without reading the files."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(*FILE)


def open_feed(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """The feed at ``path`` as a stream, whether that is a folder or a file."""
    local = lambda name: re.sub(r"^\w+:(//[^/]*)?", "", name).rstrip("/")
    first = files.select("path").first()
    if first and local(first.path) == local(path):
        # Spark streams folders only.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return read_feed_stream(spark, folder, name)
    return read_feed_stream(spark, path, "*")


def state_dir(spark: SparkSession, base: str, files: DataFrame) -> str:
    """The folder below ``base`` with the state for ``files``: a new one if the state has seen files
    that are no longer as they were."""
    log, number = f"{base}/feed_files", 1
    if has_table(spark, log):
        seen = spark.read.parquet(log)
        number = seen.agg(F.max("state")).first()[0]
        seen = seen.filter(F.col("state") == number)
        if seen.join(files, FILE, "left_anti").isEmpty():
            files = files.join(seen, FILE, "left_anti")
        else:
            number += 1
    files.withColumn("state", F.lit(number)).write.mode("append").parquet(log)
    return f"{base}/logs-{number}"


def run_pipeline(spark: SparkSession, source_dir: str, job: str, outputs=()) -> PriceFeedPipeline:
    """Run the feed pipeline over the raw price table of ``source_dir``, keeping ``outputs``.

    The current prices have the columns that the outputs are built from, or all if there are none.
    """
    path = table_path(source_dir, "stock_prices")
    files = feed_files(spark, path)
    root = state_dir(spark, lasting_dir(spark, job, source_dir), files)
    kept = {"values": {c for name in outputs for c in OUTPUTS[name]}} if outputs else {}
    pipeline = PriceFeedPipeline(spark, root, Inputs(spark, source_dir).companies, outputs=outputs, **kept)
    pipeline.run_available(open_feed(spark, path, files))
    return pipeline


def incremental_price_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current price table maintained by streaming upsert."""
    return run_pipeline(spark, source_dir, "incremental_price_load").current_prices()


def streaming_price_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price events maintained from the streamed feed."""
    return run_pipeline(spark, source_dir, "streaming_price_events", ["events"]).events()


def streaming_vwap_by_symbol(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-history VWAP per ticker maintained from the streamed feed."""
    return run_pipeline(spark, source_dir, "streaming_vwap_by_symbol", ["month_partials"]).vwap()


def streaming_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly total and peak volume maintained from the streamed feed."""
    return run_pipeline(spark, source_dir, "streaming_monthly_volume", ["month_partials"]).monthly_volume()


def stock_fact_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock performance fact maintained incrementally from the streamed feed."""
    return run_pipeline(spark, source_dir, "stock_fact_incremental_refresh", ["fact"]).fact()


def ticker_month_partials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sums and counts of the fact per ticker and month, from which VWAP and volumes follow."""
    return run_pipeline(spark, source_dir, "ticker_month_partials", ["month_partials"]).month_partials()


def volatility_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes of successive days with a significant price move, revised as the feed streams in."""
    return run_pipeline(spark, source_dir, "volatility_episodes", ["month_runs"]).volatility_episodes()
