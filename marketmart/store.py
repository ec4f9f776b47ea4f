"""Where jobs write their tables.

Every job run gets a fresh folder under one shared root, so a run never overwrites or deletes
anything it did not create itself. The root is, in order of preference:

1. the session setting ``marketmart.output.dir``;
2. the session setting ``spark.checkpoint.dir`` (the shared folder a cluster names for
   checkpoints);
3. only when Spark runs in local mode, a new temporary folder.

On a cluster without either setting the job fails rather than write to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_SETTING = "marketmart.output.dir"
CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder under which job runs write."""
    for key in (OUTPUT_DIR_SETTING, CHECKPOINT_DIR_SETTING):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="marketmart-")
    raise RuntimeError(
        f"set {OUTPUT_DIR_SETTING} or {CHECKPOINT_DIR_SETTING} to a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run has used: ``<root>/marketmart/<job>/<utc time>-<random>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/marketmart/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of ``job`` over ``source`` shares, so that a run can resume."""
    return f"{output_root(spark)}/marketmart/{job}/source-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


class TableStore:
    """Writes named tables below one run folder and reads them back.

    Writes use ``errorifexists``: a table is written once per run. Reading the written files back
    cuts the lineage, so later steps of a job (and a lost executor) never recompute upstream work.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, fmt: str = "parquet") -> "TableStore":
        return cls(spark, new_run_dir(spark, job), fmt)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, partition_by: dict | None = None) -> DataFrame:
        """Write ``df`` as ``table`` and return it read back with the same columns.

        ``partition_by`` maps a partition column name to the SQL expression computing it, e.g.
        ``{"year": "year(date)"}``. The partition column is stored as a folder level and left out
        of the returned DataFrame. Rows are dealt out by it first, so that a partition gets few
        files; adaptive execution splits the large ones.
        """
        columns = df.columns
        writer_df = df
        if partition_by:
            writer_df = df.withColumns({name: F.expr(expr) for name, expr in partition_by.items()})
            writer_df = writer_df.hint("rebalance", *partition_by)
        writer = writer_df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(table))
        return self.read(table, df.schema, list(partition_by or ()), columns)

    def read(self, table: str, schema=None, partition_columns=(), columns=None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None and not partition_columns:
            return reader.schema(schema).load(self.path(table))
        df = reader.load(self.path(table))
        if columns is None:
            columns = [c for c in df.columns if c not in partition_columns]
        out = df.select(*columns)
        if schema is not None:
            out = out.select(*[out[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return out


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a copy read from shared storage.

    Used where a plan would otherwise compute the same expensive input in several branches (a
    count and the rows it numbers, say): Spark does not share work between branches whose column
    sets differ. The copy is columnar, so each branch reads only the columns it needs.
    """
    return TableStore.for_job(df.sparkSession, "intermediate").write(df, "rows")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=(), fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``: ``append`` adds files, ``errorifexists`` refuses a used path.

    Replacing a table in place is not offered; write the new version to a new path instead (as
    :class:`TableStore` does), so readers of the old version are never cut off.
    """
    if mode not in ("append", "errorifexists"):
        raise ValueError("mode must be 'append' or 'errorifexists'")
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make each table queryable by name from Spark SQL in this session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
