"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on passages of ordinary documents and one on windows
of toxic documents. A window of text is nearer to toxic text if it compresses to fewer bytes with
the toxic dictionary. The number of such windows, the bytes saved and the text's length give a
score, through weights calibrated on the labelled documents.

Most words of a toxic document are ordinary, and groups of copies repeat their words. So the
toxic dictionary is trained on the windows around marks: words that toxic documents use in many
more different contexts than ordinary ones do. The ordinary side has the same windows with their
marks blanked out, so that the ordinary words around a mark save nothing.

Every word of a text lies in one window, and every window is compressed with both. Many words share
their endings, which say nothing of what they mean. So the gap between two words is written in three
bytes, of which the first differs between texts and dictionaries: a match can run over the beginning
of a word, but not over its end.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import Columns, map_rows, stored, unit_hash

WORDS = re.compile(r"\w+")
#: The gap between two words, in a text and in a dictionary.
GAP, DICTIONARY_GAP = b"\3\1\2", b"\4\1\2"
#: The shortest match that the compressor may use, in bytes.
MATCH = 6
#: Letters of a word's beginning that fill a match after the gap before it.
STEM = MATCH - 2
#: Words of a window.
WINDOW = 8
#: Neighbours of a word on either side that train the toxic dictionary with it.
REACH = 3
#: At most so many windows of one document, spread over its text, train the toxic dictionary.
WINDOWS_PER_DOCUMENT = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, and the weights of the score: constant, windows, bytes saved, words.

    ``blanked`` is the toxic dictionary without its marks.
    """

    ordinary: bytes
    toxic: bytes
    blanked: bytes
    weights: tuple[float, float, float, float]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=6, min_match=MATCH, target_length=64,
        strategy=zstandard.STRATEGY_BTLAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_dict_id=0, write_checksum=0,
    )
    if not dictionary:
        return zstandard.ZstdCompressor(compression_params=parameters)
    data = zstandard.ZstdCompressionDict(dictionary.replace(b" ", DICTIONARY_GAP), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=parameters)


def _written(words: list[str]) -> bytes:
    """Lower-case words as the dictionaries know them, with their beginnings in capitals."""
    return f" {' '.join([word[:STEM].upper() + word[STEM:] for word in words])} ".encode("utf-8", "replace")


def _around(words: list[str], i: int) -> bytes:
    """A word with up to ``REACH`` neighbours on either side."""
    return _written(words[max(0, i - REACH) : i + REACH + 1])


class Windows:
    """Counts a text's windows that the toxic dictionary shortens, and the bytes it saves."""

    def __init__(self, ordinary: bytes, toxic: bytes, blanked: bytes):
        self.plain, self.both = _compressor(blanked + ordinary), _compressor(toxic + ordinary)

    def measure(self, text: str | None) -> tuple[int, int, int]:
        """Windows made shorter, bytes saved, words."""
        words = WORDS.findall((text or "").lower())
        plain, both, shorter, saved = self.plain.compress, self.both.compress, 0, 0
        for i in range(0, len(words), WINDOW):
            window = _written(words[i : i + WINDOW]).replace(b" ", GAP)
            gain = len(plain(window)) - len(both(window))
            if gain > 0:
                shorter, saved = shorter + 1, saved + gain
        return shorter, saved, len(words)


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """The trained content; for samples too few or too uniform to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()[-int(size * 0.9) :]
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def _without_marks(dictionary: bytes, marks: set[str]) -> bytes:
    """The dictionary with the beginnings of marks, and of words that begin like one, blanked out in place.

    The rest of such a word stays, as ordinary words may hold the same letters further in.
    """

    def blank(data: bytes) -> bytes:
        word = data.decode("utf-8", "ignore")
        size = len(word[:STEM].encode())
        return bytes(size) + data[size:] if word.lower() in marks or word[:STEM].lower() in marks else data

    return b" ".join(map(blank, dictionary.split(b" ")))


def _features(shorter: int, saved: int, words: int) -> list[float]:
    return [1.0, math.log1p(shorter), math.log1p(saved), math.log1p(words)]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.05 * w
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + 0.05 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w = w + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, learn: Column, documents_per_class: int = 4000, evidence: float = 15.0
) -> ToxicityModel:
    """Fit the model on labelled documents.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1), and ``learn`` says
    which labels may be used. At most about ``documents_per_class`` documents of each class are
    drawn by a hash of their id. ``evidence`` is the log-likelihood ratio by which a word must
    stand out to be a mark. Without labels of both classes every score is the
    same.
    """
    labels = labels.filter(learn & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(b"", b"", b"", (8.0 if 1 in sizes else -8.0, 0.0, 0.0, 0.0))
    share = {k: min(1.0, documents_per_class / n) for k, n in sizes.items()}
    drawn = labels.filter(unit_hash(F.col("doc_id")) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    # The draw is bounded, so its ids are small enough to send to every task.
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "text")
    sample = stored(sample, "toxicity_sample")

    def pairs():
        def apply(rows: Columns) -> Columns:
            out: Columns = {"toxic": [], "context": [], "word": []}
            for toxic, text in zip(rows["toxic"], rows["text"]):
                words = WORDS.findall((text or "").lower())
                found = dict.fromkeys(zip(["", *words], words))
                # The beginning of a word counts as well, as words come with many endings.
                found |= dict.fromkeys((f"{a} {b}", b[:STEM]) for a, b in found if len(b) > STEM)
                out["toxic"] += [toxic] * len(found)
                out["context"] += [a for a, _ in found]
                out["word"] += [b for _, b in found]
            return out

        return apply

    contexts = map_rows(sample, pairs, "toxic int, context string, word string").distinct()
    words = contexts.groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b")
    )
    words = stored(words, "toxicity_words")
    total = words.agg(F.sum("a").alias("a"), F.sum("b").alias("b")).first()
    if not total.a or not total.b:
        return ToxicityModel(b"", b"", b"", (math.log((sizes[1] + 1) / (sizes[0] + 1)), 0.0, 0.0, 0.0))
    expected = total.a / (total.a + total.b)
    a, b, n = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    surprise = a * F.log(a / (n * expected)) + F.when(b > 0, b * F.log(b / (n * (1 - expected)))).otherwise(0.0)
    marks = {
        row.word
        for row in words.filter((a >= 4) & (a / total.a > 8 * b / total.b))
        .withColumn("surprise", surprise)
        .filter(F.col("surprise") >= evidence)
        .orderBy(F.desc("surprise"), "word")
        .limit(1000)
        .collect()
    }

    def passages():
        def apply(rows: Columns) -> Columns:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                words = WORDS.findall((text or "").lower())
                start = zlib.crc32(str(doc_id).encode()) % max(1, len(words) - 100)
                out.append(_written(words[start : start + 120]))
            return {"passage": out}

        return apply

    ordinary = map_rows(sample.filter("toxic = 0"), passages, "passage binary").collect()
    plain = _train_dictionary(sorted(bytes(row.passage) for row in ordinary), 16384)

    def marked():
        def apply(rows: Columns) -> Columns:
            out = []
            for text in rows["text"]:
                words = WORDS.findall((text or "").lower())
                places = [i for i, word in enumerate(words) if word in marks or word[:STEM] in marks]
                out += [_around(words, i) for i in places[:: max(1, math.ceil(len(places) / WINDOWS_PER_DOCUMENT))]]
            return {"window": out}

        return apply

    toxic = blanked = b""
    if marks:
        samples = sorted(bytes(row.window) for row in map_rows(sample.filter("toxic = 1"), marked, "window binary").collect())
        # In sorted order the trainer would see each beginning in one stretch only.
        random.Random(1).shuffle(samples)
        toxic = _train_dictionary(samples, 8192)
        blanked = _without_marks(toxic, marks)

    def measures():
        windows = Windows(plain, toxic, blanked)

        def apply(rows: Columns) -> Columns:
            found = [windows.measure(text) for text in rows["text"]]
            return {"toxic": rows["toxic"], **{k: [x[i] for x in found] for i, k in enumerate(("shorter", "saved", "words"))}}

        return apply

    seen = map_rows(sample, measures, "toxic int, shorter int, saved int, words int").collect()
    x = np.array([_features(r.shorter, r.saved, r.words) for r in seen])
    y = np.array([r.toxic for r in seen], dtype=float)
    weights = _logistic(x, y, np.array([1 / share[r.toxic] for r in seen]))
    return ToxicityModel(plain, toxic, blanked, tuple(float(w) for w in weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), windows nearer to toxic text, and words of every document.

    The whole text counts. NULL and empty texts get the score of a text without words, and
    repeated rows each get theirs.
    """

    def make():
        windows, weights = Windows(model.ordinary, model.toxic, model.blanked), np.array(model.weights)

        def apply(rows: Columns) -> Columns:
            found = [windows.measure(text) for text in rows["text"]]
            scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, float(weights @ _features(*x)))))) for x in found]
            return {"doc_id": rows["doc_id"], "score": scores, "toxic_windows": [x[0] for x in found], "words": [x[2] for x in found]}

        return apply

    return map_rows(documents.select("doc_id", "text"), make, "doc_id long, score double, toxic_windows long, words long")


def keep_ordinary(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def make():
        windows, weights = Windows(model.ordinary, model.toxic, model.blanked), np.array(model.weights)
        limit = math.log(threshold / (1 - threshold))

        def apply(rows: Columns) -> Columns:
            keep = [i for i, text in enumerate(rows["text"]) if weights @ _features(*windows.measure(text)) < limit]
            return {name: [values[i] for i in keep] for name, values in rows.items()}

        return apply

    return map_rows(documents, make, documents.schema)
