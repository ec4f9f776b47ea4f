"""History on two time axes: when a version was valid, and when it was known to be.

A change that arrives late, or is corrected, alters what is known of the past. It splits, ends or
restores versions around its own date and leaves all others. So a key's changes are walked through in
the order in which they became known, and each one closes and opens the few versions that it touches.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from marketmart.operators.scd import OPEN_END

ROWS_AT_ONCE = 10_000


def _spans(changes: Iterator[dict], open_end: date) -> Iterator[tuple]:
    """valid_from, valid_to, known_from, known_to and values of every version of one key.

    ``changes`` come in the order in which they became known. Two days with the same values in a row
    belong to one version.
    """
    days, starts, values, held = [], [], {}, {}
    for known, together in groupby(changes, key=lambda row: row["known_from"]):
        touched = set()
        for row in together:
            day = row["valid_from"]
            if day not in values:
                insort(days, day)
            values[day] = row["values"]
            after = bisect_left(days, day) + 1
            touched.update(days[after - 1 : after + 1])
        for day in touched:
            place, at = bisect_left(days, day), bisect_left(starts, day)
            was = at < len(starts) and starts[at] == day
            starts_now = place == 0 or values[days[place - 1]] != values[day]
            if starts_now and not was:
                starts.insert(at, day)
            elif was and not starts_now:
                del starts[at]
        # A version ends where the next one starts, so the one before is touched as well.
        before = {starts[bisect_left(starts, day) - 1] for day in touched if bisect_left(starts, day)}
        for day in sorted(touched | before):
            at = bisect_left(starts, day)
            version = None
            if at < len(starts) and starts[at] == day:
                version = (starts[at + 1] if at + 1 < len(starts) else open_end, values[day])
            old = held.get(day)
            if old and old[0] != version:
                yield day, old[0][0], old[1], known, old[0][1]
                del held[day]
            if version and day not in held:
                held[day] = (version, known)
    for day, (version, known) in held.items():
        yield day, version[0], known, None, version[1]


def known_history(changes: DataFrame, key: str, tracked: Sequence[str], open_end: date = OPEN_END) -> DataFrame:
    """One row per version and unbroken span of time in which it was known.

    ``changes`` has ``key``, valid_from (the date from which the ``tracked`` values hold), known_from
    (when that became known), and at most one row for each of these. A later known change for the same
    date replaces the earlier one. known_to is the first instant at which the version was no longer
    held, NULL if it still is. NULL equals NULL, and changes without key or times are left out.

    Changes that repeat what is known of their date are dropped first. A key's other changes pass
    through one task in order; it keeps in memory one set of values for each of the key's dates.
    """
    by_day = Window.partitionBy(key, "valid_from").orderBy("known_from")
    packed = changes.dropna(subset=[key, "valid_from", "known_from"]).select(key, "valid_from", "known_from", F.struct(*tracked).alias("values"))
    news = packed.withColumn("_last", F.lag("values").over(by_day)).filter("_last IS NULL OR NOT (_last <=> values)").drop("_last")
    ordered = news.repartition(key).sortWithinPartitions(key, "known_from", "valid_from")
    fields = {field.name: field.dataType for field in news.schema}
    schema = StructType(
        [StructField(name, fields[of]) for name, of in ((key, key), ("valid_from", "valid_from"), ("valid_to", "valid_from"))]
        + [StructField(name, fields["known_from"]) for name in ("known_from", "known_to")]
        + [StructField("values", fields["values"])]
    )
    arrow = to_arrow_schema(schema)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = []
        for name, own in groupby(rows, key=lambda row: row[key]):
            for span in _spans(own, open_end):
                found.append(dict(zip(arrow.names, (name, *span))))
                if len(found) == ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(found, schema=arrow)
                    found = []
        yield pa.RecordBatch.from_pylist(found, schema=arrow)

    return ordered.mapInArrow(walk, schema).select(key, "valid_from", "valid_to", "known_from", "known_to", "values.*")
