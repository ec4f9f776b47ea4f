"""Selection of documents that resemble a target, by importance resampling.

Two generative models of hashed word n-grams are learned: one from target text, one from all text.
The logarithm of their ratio is a document's importance weight. Adding Gumbel noise and taking the
largest k draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import Columns, Remembered, map_rows, stored, unit_hash

TOKENS = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 15
#: The weight, in n-grams, of the model of all text within that of the target. A document has 200.
PRIOR = 1000.0
#: The finest division of the range of keys that the search for the k-th key counts at once.
BINS = 1024


def ngram_counter() -> Callable[[str | None], np.ndarray]:
    """A function from a text to the buckets of its single tokens and pairs of tokens."""
    known = Remembered(lambda token: xxhash.xxh32_intdigest(token.encode("utf-8", "surrogatepass")))

    def buckets(text: str | None) -> np.ndarray:
        single = np.array([known[token] for token in TOKENS.findall((text or "").lower())], dtype=np.uint64)
        pairs = single[:-1] * np.uint64(0x9E3779B1) + single[1:] * np.uint64(0x85EBCA77)
        return np.concatenate((single % BUCKETS, (pairs >> np.uint64(7)) % BUCKETS)).astype(np.int64)

    return buckets


def fit_importance(documents: DataFrame, target: DataFrame, target_documents: int = 200_000) -> np.ndarray:
    """Per n-gram bucket, the log-ratio of its probability in target text and in all text.

    ``documents`` has doc_id and text, and all of them count as raw text; ``target`` has the
    doc_id of those that also count as target. Of these, about ``target_documents`` at most are drawn
    by a hash of their id. Each document counts with its share of n-grams, so a long one doesn't
    outweigh many others.
    """

    def make():
        buckets = ngram_counter()

        def apply(rows: Columns) -> Columns:
            sums = {False: np.zeros(BUCKETS), True: np.zeros(BUCKETS)}
            for target, text in zip(rows["target"], rows["text"]):
                found = buckets(text)
                if len(found):
                    sums[target] += np.bincount(found, minlength=BUCKETS) * (100 / len(found))
            kept = [(target, int(i), float(total[i])) for target, total in sums.items() for i in total.nonzero()[0]]
            return {name: [x[i] for x in kept] for i, name in enumerate(("target", "bucket", "weight"))}

        return apply

    ids = target.select("doc_id").distinct()
    drawn = ids.filter(unit_hash(F.col("doc_id")) < target_documents / max(1, ids.count())).withColumn("target", F.lit(True))
    # The draw is bounded, so its ids go to every task and no text is shuffled.
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left").select(F.coalesce("target", F.lit(False)).alias("target"), "text")
    sums = map_rows(texts, make, "target boolean, bucket int, weight double").groupBy("target", "bucket").agg(F.sum("weight").alias("weight"))
    raw, good = np.full(BUCKETS, 0.5), np.zeros(BUCKETS)
    for row in sums.collect():  # at most two rows per bucket
        raw[row.bucket] += row.weight
        if row.target:
            good[row.bucket] += row.weight
    raw /= raw.sum()
    # Where the target says little, its model is that of all text, so a small target gives no slant.
    return np.log((good + PRIOR * raw) / (good.sum() + PRIOR) / raw)


def importance(documents: DataFrame, ratio: np.ndarray, seed: int = 7) -> DataFrame:
    """doc_id, log_weight and key of every document; the largest keys make the sample.

    log_weight is the logarithm of how much likelier the target model makes the whole text than the
    model of all text does: the sum over its n-grams. A text without tokens, or NULL, weighs as much
    as one n-gram of the lowest ratio.
    """

    def make():
        buckets = ngram_counter()
        lowest = float(ratio.min())

        def apply(rows: Columns) -> Columns:
            found = [buckets(text) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "log_weight": [float(ratio[b].sum()) if len(b) else lowest for b in found]}

        return apply

    weights = map_rows(documents.select("doc_id", "text"), make, "doc_id long, log_weight double")
    noise = -F.log(-F.log(F.greatest(unit_hash(F.col("doc_id"), F.lit(seed)), F.lit(2.0**-53))))
    return weights.withColumn("key", F.col("log_weight") + noise)


def _threshold(keys: DataFrame, k: int) -> tuple[float, int]:
    """The k-th largest key, and how many rows with that very key belong to the first k.

    The range that holds the key is divided and counted again until one value is left.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while True:
        step = (high - low) / BINS
        inside = keys.filter((F.col("key") >= low) & (F.col("key") <= high))
        place = F.least(F.floor((F.col("key") - low) / step), F.lit(BINS - 1)) if step > 0 else F.lit(0)
        counts = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in sorted(counts.collect(), key=lambda row: -row.bin):
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
        if low == high:
            return low, k - above


def resample(documents: DataFrame, target: DataFrame, share: float = 0.5, seed: int = 7) -> DataFrame:
    """doc_id, log_weight, key and selected for every document.

    ``share`` of the documents is selected, rounded up, exactly: rows that tie for the last places
    are taken by ascending doc_id. ``target`` names the documents to resemble; if it is empty, all
    weights are equal and the sample is uniform. An empty table gives an empty result.
    """
    keys = stored(importance(documents, fit_importance(documents, target), seed), "keys")
    total = keys.count()
    k = int(np.ceil(share * total))
    if not k:
        return keys.withColumn("selected", F.lit(False))
    limit, places = _threshold(keys, k)
    # Ties have the same id or are chance hits, so there are few.
    tied = keys.filter(F.col("key") == limit)
    if tied.count() == places:
        return keys.withColumn("selected", F.col("key") >= limit)
    ranked = tied.orderBy("doc_id").limit(places).withColumn("selected", F.lit(True))
    rest = tied.exceptAll(ranked.drop("selected")).withColumn("selected", F.lit(False))
    return keys.filter(F.col("key") != limit).withColumn("selected", F.col("key") > limit).union(ranked).union(rest)
