"""Removal of benchmark items from training text.

The test items form a small inverted index of word pairs with BM25 weights. Every passage of
every training document queries it: block-max WAND skips items that can't reach the threshold and
returns all others. An item so found counts as leaked if the document holds both its question
and its answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import Columns, map_rows

WORDS = re.compile(r"\w+")
SHINGLE = 5
#: An entry of the index has up to so many words of an item; a passage twice as many, and passages
#: begin every ENTRY words, so that each run of ENTRY words lies whole in a passage.
ENTRY = 32
#: One changed word takes five shingles, which a part of fewer words can't spare.
SHORT = 30
#: Words that may be added within a short part.
SLACK = 2


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; the whole text if it is shorter."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def words_in_order(part: list[str], words: list[str], places: dict[str, list[int]]) -> float:
    """The share of a part's words that stand in their order at one place of a text.

    The place is where most of them are as far apart as in the part. ``places`` has the positions of
    each word in ``words``.
    """
    starts = Counter(at - i for i, word in enumerate(part) for at in places.get(word, ()))
    if not starts:
        return 0.0
    start = max(starts, key=lambda at: (starts[at], -at))
    found = words[max(0, start - SLACK) : start + len(part) + SLACK]
    blocks = SequenceMatcher(None, part, found, autojunk=False).get_matching_blocks()
    return sum(block.size for block in blocks) / len(part)


@dataclass
class Postings:
    """Entries that hold a term, in ascending order, their weights, and the largest per block."""

    entries: list[int]
    weights: list[float]
    block: int = 64

    def __post_init__(self):
        self.maxima = [max(self.weights[i : i + self.block]) for i in range(0, len(self.weights), self.block)]
        self.largest = max(self.maxima)


class ItemIndex:
    """BM25 index over items, each cut into entries of at most ``ENTRY`` words.

    Weights are divided by the score of the entry's own text, so 1 is a passage that holds all of
    it, and one threshold fits entries of any length.
    """

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75):
        self.item_of: list[int] = []
        terms: list[Counter] = []
        self.parts: dict[int, tuple[list[str], list[str]]] = {}
        for item, text in items:
            words = WORDS.findall((text or "").lower())
            if len(words) < 2:
                continue
            cut = len(words) - max(1, len(words) // 4)
            self.parts[item] = words[:cut], words[cut:]
            pieces = math.ceil(len(words) / ENTRY)
            size = math.ceil(len(words) / pieces)
            for start in range(0, len(words) - 1, size):
                piece = words[start : start + size]
                if pairs := Counter(zip(piece, piece[1:])):
                    self.item_of.append(item)
                    terms.append(pairs)
        spread = Counter(term for pairs in terms for term in pairs)
        mean = sum(map(Counter.total, terms)) / max(1, len(terms))
        rows: dict[tuple[str, str], list] = defaultdict(list)
        for entry, pairs in enumerate(terms):
            length = k1 * (1 - b + b * pairs.total() / mean)
            weights = {
                term: math.log(1 + (len(terms) - spread[term] + 0.5) / (spread[term] + 0.5)) * n * (k1 + 1) / (n + length)
                for term, n in pairs.items()
            }
            whole = sum(weights.values())
            for term, weight in weights.items():
                rows[term].append((entry, weight / whole))
        self.postings = {term: Postings([e for e, _ in row], [w for _, w in row]) for term, row in rows.items()}

    def search(self, terms: set[tuple[str, str]], threshold: float) -> list[tuple[int, float]]:
        """All entries that score at least ``threshold`` for these terms, with their scores."""
        found = []
        cursors = [[p.entries[0], 0, p] for p in map(self.postings.__getitem__, terms)]

        def advance(cursor: list, entry: int) -> None:
            postings = cursor[2]
            cursor[1] = bisect_left(postings.entries, entry, cursor[1])
            cursor[0] = postings.entries[cursor[1]] if cursor[1] < len(postings.entries) else math.inf

        while True:
            cursors = sorted((c for c in cursors if c[0] < math.inf), key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for i, cursor in enumerate(cursors):
                bound += cursor[2].largest
                if bound >= threshold:
                    pivot = i
                    break
            if pivot < 0:
                return found
            entry = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == entry:
                pivot += 1
            here, beyond = 0.0, math.inf if pivot + 1 == len(cursors) else cursors[pivot + 1][0]
            for _, at, postings in cursors[: pivot + 1]:
                at = bisect_left(postings.entries, entry, at)
                if at < len(postings.entries):
                    block = at // postings.block
                    here += postings.maxima[block]
                    last = min(len(postings.entries), (block + 1) * postings.block) - 1
                    beyond = min(beyond, postings.entries[last] + 1)
            if here < threshold:  # no entry up to the nearest end of a block can reach it
                target = max(beyond, entry + 1)
            elif cursors[0][0] == entry:
                score = sum(postings.weights[at] for _, at, postings in cursors[: pivot + 1])
                if score >= threshold:
                    found.append((entry, score))
                target = entry + 1
            else:
                target = entry
            for cursor in cursors[: pivot + 1]:
                if cursor[0] < target:
                    advance(cursor, target)

    def leaks(self, text: str | None, threshold: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """Leaked items of a document: item, best score, share of question and of answer found."""
        words = WORDS.findall((text or "").lower())
        postings = self.postings
        hits: dict[int, set] = defaultdict(set)
        for i, pair in [(i, pair) for i, pair in enumerate(zip(words, words[1:])) if pair in postings]:
            part = i // ENTRY
            hits[part].add(pair)  # the passage that begins at part * ENTRY, and the one before it
            if part:
                hits[part - 1].add(pair)
        best: dict[int, float] = {}
        for terms in hits.values():
            if sum(postings[t].largest for t in terms) >= threshold:
                for entry, score in self.search(terms, threshold):
                    item = self.item_of[entry]
                    best[item] = max(best.get(item, 0.0), score)
        if not best:
            return []
        own, out = shingles(words), []
        places: dict[str, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            places[word].append(at)
        # A short answer is one shingle of its own length.
        shorter: dict[int, set] = {SHINGLE: own}
        for item, score in sorted(best.items()):
            shares = []
            for part in self.parts[item]:
                wanted, size = shingles(part), min(SHINGLE, len(part))
                if size not in shorter:
                    shorter[size] = set(zip(*(words[i:] for i in range(size))))
                share = len(wanted & shorter[size]) / len(wanted)
                if share < overlap and len(part) < SHORT:
                    share = max(share, words_in_order(part, words, places))
                shares.append(share)
            if min(shares) >= overlap:
                out.append((item, score, *shares))
        return out


def _indexes(benchmark: DataFrame, items_per_index: int) -> list[ItemIndex]:
    """Indexes of at most about ``items_per_index`` items; the items, not the documents, set their number."""
    items = benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    count = items.count()
    parts = math.ceil(count / items_per_index)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, parts)))
    return [ItemIndex(sorted(map(tuple, items.filter(part == i).collect()))) for i in range(parts)]


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, items_per_index: int = 20_000
) -> DataFrame:
    """doc_id, item_id, score, question_overlap and answer_overlap of every leaked item.

    ``benchmark`` has item_id and text; the last quarter of an item's words counts as its answer,
    the rest as its question, and each must be in the document by ``overlap`` of its five-word
    shingles. A part of fewer than 30 words may also be there by the same share of its words, in
    order and in one place, so that a changed word doesn't hide it. Items of fewer than two words are never found, nor is anything in NULL or empty
    texts. A large benchmark is indexed in parts, each sent to the tasks in turn.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    out = documents.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, items_per_index):

        def make(index=index):
            def apply(rows: Columns) -> Columns:
                found = [(d, *leak) for d, text in zip(rows["doc_id"], rows["text"]) for leak in index.leaks(text, threshold, overlap)]
                names = ("doc_id", "item_id", "score", "question_overlap", "answer_overlap")
                return {name: [x[i] for x in found] for i, name in enumerate(names)}

            return apply

        out = out.union(map_rows(documents.select("doc_id", "text"), make, schema))
    return out


def without_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, items_per_index: int = 20_000
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in _indexes(benchmark, items_per_index):

        def make(index=index):
            def apply(rows: Columns) -> Columns:
                keep = [i for i, text in enumerate(rows["text"]) if not index.leaks(text, threshold, overlap)]
                return {name: [values[i] for i in keep] for name, values in rows.items()}

            return apply

        documents = map_rows(documents, make, documents.schema)
    return documents
