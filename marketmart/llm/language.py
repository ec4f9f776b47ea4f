"""Language identification by unigram pieces, summed over all segmentations.

Each language has probabilities for the pieces of a fixed public vocabulary. The probability of a
word is the sum over every way to cut it into pieces, which the forward algorithm finds in one
pass over its letters. A text's words are independent, so their log-probabilities add up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import Columns, map_rows, unit_hash

#: Runs of letters. Longer runs are scored in parts of LONGEST letters.
WORDS = re.compile(r"[^\W\d_]+")
LONGEST = 40
#: What the vocabulary puts before a piece that begins a word.
START = "▁"
UNDETERMINED = "und"
#: Multiplier of the rolling hash that finds pieces.
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    words = WORDS.findall(text.lower())
    if max(map(len, words), default=0) > LONGEST:
        words = [word[i : i + LONGEST] for word in words for i in range(0, len(word), LONGEST)]
    return words


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), -1).astype(np.uint64)


def _hashes(letters: np.ndarray) -> np.ndarray:
    value = np.zeros(len(letters), dtype=np.uint64)
    for column in letters.T:
        value = value * BASE + column
    return value


@dataclass(frozen=True)
class LanguageModel:
    """Languages, pieces, and each piece's probability in every language.

    A letter that isn't a piece has the probability ``unknown``.
    """

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    probabilities: np.ndarray
    unknown: float = 1e-7

    def word_logs(self) -> Callable[[list[str]], np.ndarray]:
        """A function from words to the logarithm of their probability in every language."""
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, piece in enumerate(self.pieces):
            by_length[len(piece)].append(i)
        tables = {}
        for size, numbers in by_length.items():
            hashes = _hashes(_letters([self.pieces[i] for i in numbers]))
            order = np.argsort(hashes)
            tables[size] = hashes[order], np.array(numbers)[order]
        # Two more rows: for what is no piece, and for a single letter that is none.
        table = np.vstack([self.probabilities, np.zeros(len(self.languages)), np.full(len(self.languages), self.unknown)])
        none, unknown = len(self.pieces), len(self.pieces) + 1

        def forward(words: list[str]) -> np.ndarray:
            letters = _letters([START + word for word in words])
            length = letters.shape[1]
            reached = np.zeros((length + 1, len(words), len(self.languages)))
            reached[0] = 1.0
            value = np.zeros_like(letters)
            found = {}
            for size in range(1, length + 1):  # value[:, i] is the hash of size letters from i on
                value = value[:, : length - size + 1] * BASE + letters[:, size - 1 :]
                if size in tables:
                    hashes, numbers = tables[size]
                    at = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
                    found[size] = np.where(hashes[at] == value, numbers[at], unknown if size == 1 else none)
                elif size == 1:
                    found[size] = np.full(value.shape, unknown)
            for end in range(1, length + 1):
                for size, numbers in found.items():
                    if size <= end and (numbers[:, end - size] != none).any():
                        reached[end] += reached[end - size] * table[numbers[:, end - size]]
            return np.log(np.maximum(reached[-1], 1e-300))

        def logs(words: list[str]) -> np.ndarray:
            out = np.empty((len(words), len(self.languages)))
            groups: dict[int, list[int]] = defaultdict(list)
            for i, word in enumerate(words):
                groups[len(word)].append(i)
            for group in groups.values():
                out[group] = forward([words[i] for i in group])
            return out

        return logs

    def classifier(self, cached_words: int = 300_000) -> Callable[[list[str | None]], list[tuple[str, float]]]:
        """A function from texts to their likeliest languages and those languages' posteriors."""
        word_logs = self.word_logs()
        known: dict[str, int] = {}
        logs = np.empty((0, len(self.languages)))

        def classify(texts: list[str | None]) -> list[tuple[str, float]]:
            nonlocal logs
            words = [words_of(text) if text and any(map(str.isalpha, text)) else [] for text in texts]
            if not self.languages:
                return [(UNDETERMINED, 0.0)] * len(texts)
            if len(known) > cached_words:
                known.clear()
                logs = logs[:0]
            new = list({word for own in words for word in own}.difference(known))
            known.update(zip(new, range(len(known), len(known) + len(new))))
            logs = np.concatenate((logs, word_logs(new)))
            out = []
            for own in words:
                total = logs[[known[word] for word in own]].sum(axis=0) if own else None
                if total is None:
                    out.append((UNDETERMINED, 0.0))
                else:
                    best = int(total.argmax())
                    out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
            return out

        return classify


def fit_languages(documents: DataFrame, learn: Column, vocabulary: str, documents_per_language: int = 2000) -> LanguageModel:
    """Learn piece probabilities from the text and lang of the documents that ``learn`` selects.

    ``vocabulary`` is the path of a sentencepiece model, readable on every machine. At most about
    ``documents_per_language`` documents of each language are drawn by a hash of their id.
    """
    labelled = documents.select("doc_id", "lang", "text").filter(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = labelled.groupBy("lang").agg((documents_per_language / F.count("*")).alias("share"))
    # A row per language, as many as the model has columns.
    sample = labelled.join(F.broadcast(share), "lang").filter(unit_hash(F.col("doc_id")) < F.col("share")).select("lang", "text")

    def count():
        pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)

        def apply(rows: Columns) -> Columns:
            found: dict[str, Counter] = {}
            for lang, text in zip(rows["lang"], rows["text"]):
                found.setdefault(lang, Counter()).update(pieces.encode(" ".join(words_of(text)), num_threads=1))
            flat = [(lang, piece, n) for lang, counts in found.items() for piece, n in counts.items()]
            return {name: [x[i] for x in flat] for i, name in enumerate(("lang", "piece", "n"))}

        return apply

    counts = map_rows(sample, count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    rows = counts.collect()  # at most the vocabulary's size per language
    languages = sorted({row.lang for row in rows})
    processor = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    table = np.full((processor.get_piece_size(), len(languages)), 0.01)
    for row in rows:
        table[row.piece, languages.index(row.lang)] += row.n
    table /= table.sum(axis=0)
    names = [processor.id_to_piece(i) for i in range(len(table))]
    used = [
        i
        for i, name in enumerate(names)
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)) and name == name.lower()
    ]
    return LanguageModel(tuple(languages), tuple(names[i] for i in used), table[used])


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every document, from its whole text alone.

    Texts that are NULL or have no letter get ``und`` and score 0. Repeated rows each get a result.
    """

    def make():
        classify = model.classifier()

        def apply(rows: Columns) -> Columns:
            found = classify(rows["text"])
            return {"doc_id": rows["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

        return apply

    return map_rows(documents.select("doc_id", "text"), make, "doc_id long, lang_pred string, score double")
