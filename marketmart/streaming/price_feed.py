"""Continuous processing of the price feed with Structured Streaming.

One streaming query reads the feed once, in arrival order, in any number of micro-batches.

* **State.** The logs below are the only state. Spark checkpoints which files of the feed a batch has
  read, so a restart resumes exactly where the last committed batch ended: no record is lost or
  counted twice, whatever the batch boundaries. A batch costs what its own records and the months
  they touch cost, however long the feed has run.
* **Outputs.** ``foreachBatch`` appends what a micro-batch brings to logs under ``root``; each reader
  reduces a log to its final table. A late record
  may be older than one in the log, and a batch replayed after a crash appends identical rows again.
  Each reader is immune to both, as the latest arrival wins and copies don't count.
  - ``current_prices/``: the valid records, partitioned by trade month, with few files each; latest
    ``ingested_at`` per key wins. They are shuffled once, by month. A batch reads back only the months
    it touched.
  - ``events/``: per touched key, its event (or a marker that it has none); latest wins.
  - ``month_partials/``: sums and counts per ticker and month of the fact. The ticker-months that a
    batch touched are computed again from the current prices of those months; the latest batch per
    ticker-month wins. VWAP and monthly volumes add up from them, without reading prices.
  - ``month_runs/``: runs of significant moves per ticker and month, kept in the same way. Episodes
    join them across months.
  - ``fact_ids/``: the id of each row of the stock performance fact, which keeps that of its first
    batch. The fact takes its values from the current prices when it is read.
* **Quarantine.** A second query appends records with an unparseable trade date to a Parquet
  file sink, whose commit log makes it exactly-once.

Nothing under ``root`` is ever deleted or rewritten; the logs only grow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketmart import sources
from marketmart.functions import title_case
from marketmart.operators import assign_keys
from marketmart.plans import events as event_plans
from marketmart.plans import facts as fact_plans
from marketmart.plans import months as month_plans
from marketmart.sources.schemas import CURRENT_PRICES, PRICE_VALUE_COLUMNS, STOCK_PRICES

_VALUES = [*PRICE_VALUE_COLUMNS, "volume"]
# Logs kept besides the current prices and the quarantine, which are always kept, and the price columns
# that each is built from.
OUTPUTS = {
    "events": ["open", "close"],
    "month_partials": ["open", "volume"],
    "month_runs": ["open", "close"],
    "fact": ["open", "close", "volume"],
}
_KEY = ["symbol", "trade_date"]
# Ids of fact rows first written in batch b start at b * _BATCH_ID_SPAN + 1.
_BATCH_ID_SPAN = 1 << 32


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The raw feed as a stream: files matching ``file_glob`` in ``folder``, oldest first."""
    reader = spark.readStream.format(fmt).schema(STOCK_PRICES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # By default, files much older than the newest one are passed over, and late ones may well be.
    return reader.option("maxFileAge", "36500d").load(folder)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files were written to ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _month_number(date):
    """``yyyymm`` of a date, the partition value of the current-price log."""
    return F.year(date) * 100 + F.month(date)


def _latest_by_key(df: DataFrame, keys, order: str) -> DataFrame:
    """Per key, the row with the largest ``order`` value (ties are identical copies)."""
    rest = [c for c in df.columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [order, *rest]])


class PriceFeedPipeline:
    """Streaming upsert of the price feed and the tables maintained from it.

    ``root`` holds the checkpoints and logs of one pipeline and must be on storage every executor
    and the driver can reach. ``companies`` (the static profiles) decides which tickers enter the
    fact; the calendar bounds are those of the batch fact. ``outputs`` names the logs to keep
    besides the current prices and the quarantine, and ``values`` the price columns of the current prices
    (all by default), among which must be those of the outputs. Keep both the same across restarts of
    one ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        companies: DataFrame,
        start: str = fact_plans.CALENDAR_START,
        end: str = fact_plans.CALENDAR_END,
        outputs: Iterable[str] = OUTPUTS,
        values: Iterable[str] = _VALUES,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.companies = companies
        self.start = start
        self.end = end
        self.outputs = set(outputs)
        unknown = self.outputs - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {list(OUTPUTS)}")
        self.values = [c for c in _VALUES if c in set(values)]
        missing = {c for name in self.outputs for c in OUTPUTS[name]} - set(self.values)
        if missing:
            raise ValueError(f"the outputs need {sorted(missing)} among the values")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------------------------------------
    # Running

    def start_queries(self, feed: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the upsert query and the quarantine query; return both."""
        # Named here, as each use of a batch reads every column that the stream has.
        records = sources.valid_price_records(feed).select(*_KEY, "ingested_at", *self.values)
        upsert = records.writeStream.foreachBatch(self._process_streamed)
        upsert = upsert.option("checkpointLocation", self._path("_checkpoints/upsert"))
        rejected = sources.price_quarantine(feed)
        quarantine = (
            rejected.writeStream.format("parquet")
            .option("checkpointLocation", self._path("_checkpoints/quarantine"))
            .option("path", self._path("quarantine"))
        )
        if available_now:
            upsert, quarantine = upsert.trigger(availableNow=True), quarantine.trigger(availableNow=True)
        elif processing_time:
            upsert = upsert.trigger(processingTime=processing_time)
            quarantine = quarantine.trigger(processingTime=processing_time)
        return [upsert.start(), quarantine.start()]

    def run_available(self, feed: DataFrame) -> None:
        """Process everything the feed holds now, in as many micro-batches as it takes, then stop."""
        queries: list[StreamingQuery] = self.start_queries(feed, available_now=True)
        for query in queries:
            query.awaitTermination()

    # ------------------------------------------------------------------------------------------
    # One micro-batch

    def _process_streamed(self, batch: DataFrame, batch_id: int) -> None:
        # Times stored as 64-bit numbers are faster to write and read. A stream has a session of its own.
        batch.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        self.process_batch(batch, batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append the outputs of one micro-batch.

        ``batch`` holds price records with a valid date: ``symbol, trade_date, ingested_at`` and the price
        and volume columns. Each output reduces them with only the columns that it needs.
        """
        if batch.isEmpty():
            return
        records = sources.clean_prices(batch.select(*_KEY, "ingested_at", *self.values))
        records = records.withColumn("batch_id", F.lit(batch_id).cast("long"))
        by_month = records.withColumn("trade_month", _month_number(F.col("trade_date")))
        # Dealt out by month, as otherwise every task writes a file for each month.
        self._append(by_month.hint("rebalance", "trade_month"), "current_prices", ["trade_month"])
        if "events" in self.outputs:
            self._append_events(sources.latest_records(records, [*_KEY, "batch_id"], OUTPUTS["events"]))
        if "month_partials" in self.outputs:
            rows = self._fact_rows(self._touched_months(batch, batch_id, OUTPUTS["month_partials"]))
            rows = rows.select(*month_plans.MONTH, F.col("trade_date").alias("date"), F.col("open").alias("opening_price"), "volume")
            self._append_months(month_plans.build_ticker_month_partials(rows), "month_partials", batch_id)
        if "month_runs" in self.outputs:
            prices = self._touched_months(batch, batch_id, OUTPUTS["month_runs"])
            self._append_months(month_plans.build_month_runs(prices), "month_runs", batch_id)
        if "fact" in self.outputs:
            self._append_fact_ids(self._fact_rows(batch.select(*_KEY).distinct()).select(*_KEY), batch_id)

    def _append(self, df: DataFrame, name: str, partition_by=None) -> None:
        # Arrival times hardly repeat, so a dictionary of them only costs time.
        writer = df.write.mode("append").format("parquet").option("parquet.enable.dictionary#ingested_at", False)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self._path(name))

    def _exists(self, name: str) -> bool:
        return has_table(self.spark, self._path(name))

    def _fact_rows(self, current: DataFrame) -> DataFrame:
        names = self.companies.select("symbol", title_case(F.col("long_name")).alias("long_name"))
        rows = current.filter(F.col("trade_date").between(F.lit(self.start).cast("date"), F.lit(self.end).cast("date")))
        return rows.join(names, "symbol")

    def _append_events(self, current: DataFrame) -> None:
        is_event = event_plans.is_significant(F.col("open"), F.col("close")).alias("is_event")
        self._append(current.select(*event_plans.event_values(), "ingested_at", "batch_id", is_event), "events")

    def _touched_months(self, batch: DataFrame, batch_id: int, values: list[str]) -> DataFrame:
        """The current prices of every ticker-month that a batch touched, dealt out by ticker and month."""
        log = self.spark.read.parquet(self._path("current_prices"))
        if batch_id > 0:  # the first batch touched all there is
            months = batch.select(_month_number(F.col("trade_date"))).distinct().collect()  # one value per calendar month
            log = log.filter(F.col("trade_month").isin([month for (month,) in months]))
        # A batch that is run again doesn't see later ones.
        rows = log.filter(F.col("batch_id") <= batch_id)
        if batch_id > 0:
            touched = log.filter(F.col("batch_id") == batch_id).select("symbol", "trade_month").distinct()
            rows = rows.join(touched, ["symbol", "trade_month"], "left_semi")
        rows = rows.withColumn("month_start", F.trunc("trade_date", "month")).repartition(*month_plans.MONTH)
        return sources.latest_records(rows, [*month_plans.MONTH, "trade_date"], values)

    def _append_months(self, months: DataFrame, name: str, batch_id: int) -> None:
        values = [c for c in months.columns if c not in month_plans.MONTH]
        packed = months.select(*month_plans.MONTH, F.struct(*values).alias("month"))
        self._append(packed.withColumn("batch_id", F.lit(batch_id).cast("long")), name)

    def _latest_months(self, name: str) -> DataFrame:
        log = self.spark.read.parquet(self._path(name))
        latest = [F.max_by(f"month.{c}", "batch_id").alias(c) for c in log.schema["month"].dataType.names]
        return log.groupBy(*month_plans.MONTH).agg(*latest)

    def _append_fact_ids(self, days: DataFrame, batch_id: int) -> None:
        start = batch_id * _BATCH_ID_SPAN + 1
        self._append(assign_keys(days, "fact_id", ["trade_date", "symbol"], start=start, materialize_input=False), "fact_ids")

    # ------------------------------------------------------------------------------------------
    # Reading the maintained tables

    def _reduced(self, name: str, keys: list[str]) -> DataFrame:
        """One row per key of log ``name``: the values that arrived last."""
        return _latest_by_key(self.spark.read.parquet(self._path(name)).drop("batch_id", "trade_month"), keys, "ingested_at")

    def current_prices(self) -> DataFrame:
        """One row per ticker-day: the record with the latest arrival time."""
        columns = [c for c in CURRENT_PRICES.fieldNames() if c in {*_KEY, "ingested_at", *self.values}]
        if not self._exists("current_prices"):
            return self.spark.createDataFrame([], CURRENT_PRICES).select(*columns)
        log = self.spark.read.parquet(self._path("current_prices"))
        return sources.latest_records(log, _KEY, self.values).select(*columns)

    def quarantine(self) -> DataFrame:
        """Records rejected for an unparseable trade date (the file sink's committed files)."""
        schema = "symbol string, trade_date_text string, ingested_at timestamp, source_file string, reason string"
        return self.spark.read.schema(schema).parquet(self._path("quarantine"))

    def events(self) -> DataFrame:
        """Events of the current records, numbered by ticker and date."""
        if not self._exists("events"):
            return event_plans.build_price_event_dim(self.current_prices())
        latest = self._reduced("events", ["event_name", "event_date"]).filter("is_event")
        return assign_keys(latest, "event_id", ["event_name", "event_date"]).select(*event_plans.EVENT_COLUMNS)

    def month_partials(self) -> DataFrame:
        """Sums and counts of the fact per ticker and month."""
        if not self._exists("month_partials"):
            rows = self._fact_rows(self.current_prices())
            rows = rows.select("symbol", F.col("trade_date").alias("date"), F.col("open").alias("opening_price"), "volume")
            return month_plans.build_ticker_month_partials(rows)
        return self._latest_months("month_partials")

    def vwap(self) -> DataFrame:
        """Whole-history VWAP per ticker in the fact."""
        return month_plans.vwap_from_partials(self.month_partials())

    def monthly_volume(self) -> DataFrame:
        """Total and peak ticker-day volume of the fact per month."""
        return month_plans.monthly_volume_from_partials(self.month_partials())

    def volatility_episodes(self) -> DataFrame:
        """Runs of successive trading days with a significant move."""
        if not self._exists("month_runs"):
            return month_plans.build_volatility_episodes(month_plans.build_month_runs(self.current_prices()))
        return month_plans.build_volatility_episodes(self._latest_months("month_runs"))

    def fact(self) -> DataFrame:
        """The stock performance fact with whole-history mean volume and VWAP.

        Each ticker-day takes its latest values and keeps the id it was first written with.
        """
        if not self._exists("fact_ids"):
            prices = self.current_prices()
            return fact_plans.build_price_fact(fact_plans.build_stock_performance_fact(prices, self.companies))
        log = self.spark.read.parquet(self._path("current_prices"))
        prices = sources.latest_records(log, _KEY, OUTPUTS["fact"])
        rows = fact_plans.fact_rows(prices, self.companies, self.start, self.end)
        ids = self.spark.read.parquet(self._path("fact_ids")).withColumnRenamed("trade_date", "date")
        ids = ids.groupBy("symbol", "date").agg(F.min("fact_id").alias("fact_id"))
        return fact_plans.build_price_fact(rows.join(ids, ["symbol", "date"]), rows)
