"""Near-duplicate detection by SimHash fingerprints and a pigeonring filter.

Two fingerprints that differ in at most k bits are found without comparing all pairs. Cut the 64
bits into k + 1 segments on a ring. By the pigeonring principle some segment starts a chain along
which the differing bits never exceed their proportional budget: none in its first segment, and
at most one in its first two. So a fingerprint is filed under one key per bit position: that bit
is masked out of its segment, which together with the segment before it makes the key. Two
fingerprints that satisfy the chain condition share a key, and only those get the full Hamming
check.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import Columns, map_rows, stored
from marketmart.llm.components import connected_components

SEED = 42
SHINGLES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if more than half the shingles' hashes have it. A text with fewer words than a
    shingle counts as one shingle; without words the fingerprint is zero.
    """
    # On bytes, lower() changes A-Z only and split() cuts at the ASCII white space.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[start : start + SHINGLES_AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in part], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long that holds the 64 bits) of every document's whole text."""

    def make():
        def apply(rows: Columns) -> Columns:
            found = np.array([fingerprint(text, shingle_words) for text in rows["text"]], dtype=np.uint64)
            return {"doc_id": rows["doc_id"], "fingerprint": found.view(np.int64).tolist()}

        return apply

    return map_rows(documents.select("doc_id", "text"), make, "doc_id long, fingerprint long")


def _chain_masks(bits: int) -> list[int]:
    """For each bit position, the mask of its segment without that bit and of the segment before."""
    edges = [round(64 * i / (bits + 1)) for i in range(bits + 2)]
    segments = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    masks = []
    for i, segment in enumerate(segments):
        for position in range(edges[i], edges[i + 1]):
            mask = (segment | segments[i - 1]) & ~(1 << position)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def similar_fingerprints(distinct: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs a < b of different fingerprints that differ in at most ``bits`` bits.

    ``distinct`` has each fingerprint once, in the column fingerprint.
    """
    if bits < 1:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = F.array(*[F.lit(m).cast("long") for m in _chain_masks(bits)])
    keys = distinct.select("fingerprint", F.posexplode(masks).alias("position", "mask")).select(
        F.xxhash64("position", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"), "fingerprint"
    )
    # Nearly every key has one fingerprint. The others are few, and are stored before they are paired.
    by_key = Window.partitionBy("key").orderBy("fingerprint")
    shared = stored(
        keys.withColumn("before", F.lag("fingerprint").over(by_key))
        .withColumn("after", F.lead("fingerprint").over(by_key))
        .filter("before IS NOT NULL OR after IS NOT NULL")
        .select("key", "fingerprint"),
        "shared_keys",
    )
    left, right = shared.withColumnRenamed("fingerprint", "a"), shared.withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits)
    return left.join(right, "key").filter(near).select("a", "b").distinct()


def _groups(documents: DataFrame, shingle_words: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """doc_id and fingerprint of every document, and the component_id of every fingerprint."""
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    components = connected_components(similar_fingerprints(classes.select("fingerprint"), bits))
    members = components.withColumnRenamed("node", "fingerprint").join(classes, "fingerprint")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("lowest"))
    linked = members.join(lowest, "component").select("fingerprint", "lowest")
    names = classes.join(linked, "fingerprint", "left")
    return prints, names.select("fingerprint", F.coalesce("lowest", "first_id").alias("component_id"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents are linked if their fingerprints differ in at most ``bits`` bits; component_id is the
    smallest doc_id reachable over links. Equal fingerprints are compared once, whatever the
    number of copies. NULL texts count as empty. A row without a doc_id joins its group but never
    names it; a group of such rows alone has no component_id.
    """
    prints, names = _groups(documents, shingle_words, bits)
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay. All columns are kept.
    """
    _, names = _groups(documents, shingle_words, bits)
    kept = names.select(F.col("component_id").alias("doc_id")).distinct()
    first = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.union(documents.filter("doc_id IS NULL"))
