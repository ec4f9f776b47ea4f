"""Importance resampling against the same models counted in memory (all texts made up for the test)."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketmart.llm import quality

GOOD, BAD = "the calm river runs past old stone houses".split(), "WIN cash now !!! click here fast ###".split()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    return [(i, " ".join(draw.choices(GOOD if i % 3 else BAD, k=draw.randrange(1, 40)))) for i in range(120)] + [(200, None), (201, "")]


def test_weight_is_the_likelihood_ratio_of_the_whole_text(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    buckets, target = quality.ngram_counter(), {i for i, _ in rows if i % 3 and i < 60}
    raw, good = defaultdict(lambda: 0.5), defaultdict(float)
    for doc_id, text in rows:
        found = buckets(text)
        for bucket in found:
            raw[bucket] += 100 / len(found)
            if doc_id in target:
                good[bucket] += 100 / len(found)
    total = sum(raw.values()) + 0.5 * (quality.BUCKETS - len(raw))
    share = {b: raw[b] / total for b in raw}
    mass = sum(good.values()) + quality.PRIOR
    ratio = {b: math.log((good[b] + quality.PRIOR * share[b]) / mass / share[b]) for b in raw}
    found = quality.resample(docs, docs.filter("doc_id % 3 <> 0 AND doc_id < 60"), share=0.5).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        expected = sum(ratio[b] for b in buckets(texts[row.doc_id])) if texts[row.doc_id] else min(ratio.values())
        assert row.log_weight == pytest.approx(expected, abs=1e-6)
    ranked = sorted(found, key=lambda row: -row.key)
    assert [row.selected for row in ranked] == [True] * 61 + [False] * 61


def test_a_bounded_draw_of_the_target_is_enough(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.filter("doc_id % 3 <> 0")
    ratio = quality.fit_importance(docs, target, target_documents=20)
    weights = {row.doc_id: row.log_weight for row in quality.importance(docs, ratio).collect()}
    assert min(weights[i] for i in range(120) if i % 3) > max(weights[i] for i in range(120) if i % 3 == 0)


def test_tied_rows_fill_the_last_places(spark):
    repeated = spark.createDataFrame([(1, "one and the same")] * 7 + [(2, "another text")], "doc_id long, text string")
    for share, chosen in ((0.5, 4), (0.01, 1), (1.0, 8), (0.0, 0)):
        found = quality.resample(repeated, repeated.filter(F.col("doc_id") == 1), share=share)
        assert [found.count(), found.filter("selected").count()] == [8, chosen]
