"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmart.store import TableStore

#: A function gets so many rows at a time, or fewer if they hold more than so many bytes.
ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 4_000_000

Columns = dict[str, list]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, so later steps (and a
    lost executor) never compute it again."""
    path = TableStore.for_job(df.sparkSession, name).path("rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def unit_hash(*columns: Column) -> Column:
    """A repeatable number in [0, 1) per row."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def map_rows(df: DataFrame, make: Callable[[], Callable[[Columns], Columns]], schema: str | StructType) -> DataFrame:
    """Apply a function from columns to columns, a few hundred rows at a time.

    ``make`` runs once per task, so a model is set up once. The function may return any number
    of rows. Small slices keep a worker's memory bounded when texts are long.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            rows = max(1, min(ROWS_AT_ONCE, BYTES_AT_ONCE * batch.num_rows // max(1, batch.nbytes)))
            for start in range(0, batch.num_rows, rows):
                out = apply(batch.slice(start, rows).to_pydict())
                yield pa.RecordBatch.from_pydict(out, schema=arrow)

    return df.mapInArrow(run, schema)


class Remembered(dict):
    """A cache of a function's results that starts afresh when it holds ``limit`` of them."""

    def __init__(self, function: Callable, limit: int = 300_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value
