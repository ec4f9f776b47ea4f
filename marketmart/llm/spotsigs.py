"""Document fingerprints from SpotSigs.

A spot signature is a common word and the content words that follow it. Common words are spread
evenly over running text and rare in menus and tables, so the set of a text's spot signatures
stands for its prose. Sets are compared by Jaccard similarity. Two sets can be similar only if
their sizes are: sets are partitioned by size, only neighbouring partitions meet, and a comparison
ends as soon as the threshold is out of reach.
"""

from __future__ import annotations

import base64
import math
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import Columns, map_rows, stored

WORDS = re.compile(r"\w+")
#: Common words of English, French, German and Spanish that start a signature.
ANCHORS = frozenset(
    """
    a an and are as at be by for from has in is it of on or that the this to was were which with
    au avec ce dans de des du elle en est et il la le les mais ou par pas pour que qui se sur un une
    als auf aus bei das dem den der die ein eine er es für ist mit nicht sich sie und von war wie zu
    al como con del el ella era es los las lo más no o para pero por que se su sus una y
    """.split()
)
CHAIN = 2


def spot_signatures(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's spot signatures.

    A text without one, because it has no anchor or ends before a chain is full, counts as a
    single signature of all its words; a text without words has none.
    """
    words = WORDS.findall((text or "").lower())
    places = [i for i, word in enumerate(words) if word not in ANCHORS]
    chains = {}
    for k, first in enumerate(places[: len(places) - CHAIN + 1]):
        if first and words[first - 1] in ANCHORS:
            chains[" ".join((words[first - 1], *(words[i] for i in places[k : k + CHAIN])))] = None
    if not chains and words:
        chains = {" ".join(words): None}
    return np.unique(np.array([xxhash.xxh32_intdigest(c.encode("utf-8", "surrogatepass")) for c in chains], dtype="<u4"))


def pruned_jaccard(a: np.ndarray, b: np.ndarray, threshold: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; 0 if their sizes alone rule out ``threshold``."""
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def encoded(signatures: np.ndarray) -> str:
    """The set as text: base64 of its little-endian 32-bit hashes in ascending order."""
    return base64.b64encode(signatures.tobytes()).decode()


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare both and the next document.

    The edited text has its last quarter of code points replaced by as many from the start of the
    next document in ascending doc_id; the last document is followed by the first. Documents are
    dealt out in runs of neighbouring ids, and each run also gets the document that begins the
    next run, so that no task needs more than its run. NULL texts count as empty. Rows without a
    doc_id are left out, as they have no place in the order; rows that repeat one follow each
    other in any order.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    runs = min(10_000, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / runs for i in range(1, runs)]
    cuts = sorted(set(documents.select(F.percentile_approx("doc_id", F.lit(shares), F.lit(100 * runs))).first()[0] or []))
    limits = np.array(cuts, dtype=np.int64)

    @F.pandas_udf("int")
    def run_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, doc_id.to_numpy()).astype("int32"))

    run = run_of("doc_id")
    firsts = [(r.run, r.first) for r in documents.groupBy(run.alias("run")).agg(F.min("doc_id").alias("first")).orderBy("run").collect()]
    # The first document of each run also follows the run before it, and the very first the last.
    follows = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    guests = documents.join(F.broadcast(spark.createDataFrame(follows, "doc_id long, run int")), "doc_id")
    guests = guests.select("run", F.lit(True).alias("guest"), "doc_id", "text")
    dealt = documents.select(run.alias("run"), F.lit(False).alias("guest"), "doc_id", "text").union(guests)
    ordered = dealt.repartition(F.col("run")).sortWithinPartitions("run", "guest", "doc_id")

    def make():
        waiting: list = []

        def apply(rows: Columns) -> Columns:
            out = []
            for guest, doc_id, text in zip(rows["guest"], rows["doc_id"], rows["text"]):
                text = text or ""
                signatures = spot_signatures(text)
                if waiting:
                    out.append(_compared(*waiting.pop(), text, signatures))
                if not guest:
                    waiting.append((doc_id, text, signatures))
            names = ("doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
            return {name: [x[i] for x in out] for i, name in enumerate(names)}

        return apply

    schema = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_rows(ordered, make, schema)


def _compared(doc_id: int, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
    taken = len(text) // 4
    edited = text[: len(text) - taken] + following[:taken]
    changed = spot_signatures(edited)
    return doc_id, len(text), edited, encoded(own), encoded(changed), pruned_jaccard(own, changed), pruned_jaccard(own, other)


def similar_documents(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs a < b of documents whose signature sets have a Jaccard similarity of ``threshold`` or more.

    Documents with equal sets form a class that is compared once, under its smallest doc_id; the
    result has a row (a, b, similarity) for each similar pair of classes, and a row (smallest id,
    id, 1.0) for every further member. Classes meet only if they share one of their rarest
    signatures, enough of them that no similar pair is missed, and only within neighbouring
    partitions by size. Rows without a doc_id are left out.
    """

    def make():
        def apply(rows: Columns) -> Columns:
            return {"doc_id": rows["doc_id"], "spots": [spot_signatures(text).astype(np.int64).tolist() for text in rows["text"]]}

        return apply

    named = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    sets = stored(map_rows(named, make, "doc_id long, spots array<long>").withColumn("class", F.xxhash64("spots")), "spots")
    classes = stored(sets.groupBy("class").agg(F.min("doc_id").alias("id"), F.first("spots").alias("spots")), "spot_classes")
    members = sets.join(classes.select("class", "id"), "class").filter("doc_id <> id")
    size = F.size("spots")
    spots = classes.filter(size > 0).select("id", size.alias("size"), F.explode("spots").alias("spot"))
    spread = spots.groupBy("spot").agg(F.count("*").alias("spread"))
    ranked = spots.join(spread, "spot").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("spread", "spot"))).alias("ranked"))
    needed = (F.col("size") - F.ceil(F.lit(threshold) * F.col("size") - 1e-9) + 1).cast("int")
    level = F.floor(F.log(F.col("size").cast("double")) / -math.log(threshold) + 1e-9)
    keys = ranked.select("id", "size", level.alias("level"), F.explode(F.slice("ranked", F.lit(1), needed)).alias("key"))
    keys = stored(keys.select("id", "size", "level", F.col("key.spot").alias("spot")), "spot_keys")
    left = keys.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "spot", F.explode(F.array("level", F.col("level") + 1)).alias("level"))
    right = keys.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "spot", "level")
    fits = (F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")) & (F.col("a") != F.col("b"))
    pairs = left.join(right, ["spot", "level"]).filter(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    texts = classes.select("id", "spots")
    both = pairs.join(texts.toDF("a", "spots_a"), "a").join(texts.toDF("b", "spots_b"), "b")
    shared = F.size(F.array_intersect("spots_a", "spots_b"))
    similarity = shared / (F.size("spots_a") + F.size("spots_b") - shared)
    similar = both.select("a", "b", similarity.alias("similarity")).filter(F.col("similarity") >= threshold)
    return similar.union(members.select(F.col("id").alias("a"), F.col("doc_id").alias("b"), F.lit(1.0)))
