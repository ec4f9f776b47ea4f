"""The raw inputs of one job, read from a folder holding one Parquet file per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketmart import sources


class Inputs:
    """Lazily read raw tables and the canonical forms every builder shares.

    ``prices`` is the current price table (one row per ticker and trading day); ``labor`` has its
    report date parsed. Each property builds a plan only; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def _path(self, table: str) -> str:
        return sources.table_path(self.source_dir, table)

    @cached_property
    def companies(self) -> DataFrame:
        return sources.read_company_profiles(self.spark, self._path("company_profiles"), self.fmt)

    @cached_property
    def raw_prices(self) -> DataFrame:
        return sources.read_stock_prices(self.spark, self._path("stock_prices"), self.fmt)

    @cached_property
    def prices(self) -> DataFrame:
        return sources.current_prices(self.raw_prices)

    def prices_with(self, *columns: str) -> DataFrame:
        """Current prices carrying only the named value columns (plus key and arrival time)."""
        return sources.current_prices(self.raw_prices, columns)

    @cached_property
    def raw_labor(self) -> DataFrame:
        return sources.read_labor_stats(self.spark, self._path("labor_stats"), self.fmt)

    @cached_property
    def labor(self) -> DataFrame:
        return sources.labor_rows(self.raw_labor)

    @cached_property
    def updates(self) -> DataFrame:
        return sources.read_profile_updates(self.spark, self._path("profile_updates"), self.fmt)

    @cached_property
    def region_codes(self) -> DataFrame:
        return sources.read_region_codes(self.spark, self._path("region_codes"), self.fmt)
