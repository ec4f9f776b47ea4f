"""Division of a corpus into contiguous shards of nearly equal size in bytes.

The number of bytes before a document in the whole corpus says which shard it belongs to. It is
a prefix sum: each partition adds up its own documents and starts from the total of the partitions
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import stored
from marketmart.llm.ordering import with_places


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a file of lines: its UTF-8 bytes, none for NULL, and the line's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(documents: DataFrame, shards: int, size: Column, order_by: Sequence[Column]) -> DataFrame:
    """``documents`` with shard (from 0) and slot, the place in it (from 0).

    Shards follow one another in the order of ``order_by``. The total size is cut at equal
    distances, and a document goes to the shard that holds its middle. So a shard misses the equal
    share by at most one document at either end, and a document larger than a share can leave
    shards empty. ``size`` must be positive. Rows that tie are dealt out like others, in any order
    among themselves. An empty table gives an empty result. Columns named shard, slot, place and
    before are replaced.

    All columns are shuffled twice, so give only those that the shards need. To write the shards as
    files, pass the result to :func:`write_shards`.
    """
    kept = [c for c in documents.columns if c not in ("shard", "slot", "place", "before")]
    sized = documents.select(*kept, size.cast("long").alias("_bytes"))
    placed = stored(with_places(sized, order_by, F.col("_bytes")), "placed")
    total = placed.agg(F.sum("_bytes")).first()[0] or 1
    middle = F.col("before").cast("double") + F.col("_bytes") / 2
    shard = F.least(F.floor(middle / F.lit(float(total)) * shards), F.lit(shards - 1)).cast("int")
    cut = placed.withColumn("shard", shard)
    firsts = cut.groupBy(F.col("shard").alias("_shard")).agg(F.min("place").alias("_first"))
    located = cut.join(F.broadcast(firsts), F.col("shard") == F.col("_shard"))
    return located.select(*kept, "shard", (F.col("place") - F.col("_first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`balanced_shards` as Parquet, one folder ``shard=N`` for each.

    Every file holds a run of successive slots in order. ``path`` must not exist yet.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
