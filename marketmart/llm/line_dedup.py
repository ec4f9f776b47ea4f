"""Removal of boilerplate lines that many sites share.

A line is boilerplate if it appears on many distinct sites. The number of sites per line comes
from HyperLogLog sketches, which merge by aggregation and stay small however often a line occurs.
Only lines whose estimate lies near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import stored

#: log2 of the registers of a sketch; the standard error is about 1.04 / sqrt(2 ** 10), or 3 %.
REGISTERS = 10
#: Estimates within this share of the threshold, over four standard errors, are counted exactly.
BAND = 0.15
#: A line that very many documents hold is counted in so many parts, whose sketches are merged.
PARTS = 32


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that has text: its document, place, hash without outer blanks, and site."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.trim(F.regexp_replace("line", r"\s+", " "))
    return lines.select("doc_id", "text_hash", "source", "place", F.when(line != "", F.xxhash64(line)).alias("line_hash"))


def shared_lines(lines: DataFrame, min_sites: int = 10) -> DataFrame:
    """line_hash and sites of the lines on at least ``min_sites`` distinct sites.

    Sites that are NULL don't count. The estimate stands for lines far above the threshold.
    """
    sited = lines.filter("line_hash IS NOT NULL AND source IS NOT NULL")
    # A line can't be on more sites than it has rows, so most lines need no sketch.
    frequent = sited.groupBy("line_hash").agg(F.count("*").alias("n")).filter(F.col("n") >= min_sites)
    parts = frequent.select("line_hash", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    several = sited.withColumn("part", part).join(parts, ["line_hash", "part"], "left_semi")
    partial = several.groupBy("line_hash", "part").agg(F.hll_sketch_agg("source", F.lit(REGISTERS)).alias("sketch"))
    sketches = partial.groupBy("line_hash").agg(F.hll_union_agg("sketch").alias("sketch"))
    estimates = stored(sketches.select("line_hash", F.hll_sketch_estimate("sketch").alias("sites")), "line_sites")
    near = estimates.filter(F.col("sites").between(min_sites * (1 - BAND) - 1, min_sites * (1 + BAND) + 1)).select("line_hash")
    pairs = sited.select("line_hash", "source").distinct().join(near, "line_hash", "left_semi")
    exact = pairs.groupBy("line_hash").agg(F.count("*").alias("sites")).filter(F.col("sites") >= min_sites)
    return estimates.filter(F.col("sites") > min_sites * (1 + BAND) + 1).union(exact)


def remove_shared_lines(documents: DataFrame, min_sites: int = 10) -> DataFrame:
    """``documents`` with text free of lines that at least ``min_sites`` sites share.

    Lines are compared without differences in white space, and ``source`` names the site. A
    document that has no line of its own is a copy of a whole text rather than a text with
    boilerplate, and stays as it is. All rows and columns are kept; only text changes, and n_chars
    with it where it is a column. NULL and empty texts stay.
    """
    lines = stored(_lines(documents), "lines")
    shared = shared_lines(lines, min_sites).select("line_hash")
    # Repeated rows have the same lines, so a set of places holds for each of them.
    found = lines.join(shared, "line_hash").groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("_places"))
    found = found.select(F.col("doc_id").alias("_found_id"), F.col("text_hash").alias("_found_hash"), "_places")
    same = documents["doc_id"].eqNullSafe(found["_found_id"]) & (F.xxhash64(documents["text"]) == found["_found_hash"])
    joined = documents.join(found, same, "left")
    kept = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("_places", place))
    cut = F.col("_places").isNotNull() & F.exists(kept, lambda line: line.rlike(r"\S"))
    text = F.array_join(kept, "\n")
    changed = {"text": F.when(cut, text).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(cut, F.length(text).cast("long")).otherwise(F.col("n_chars"))
    return joined.withColumns(changed).select(*documents.columns)
