"""Secrets in text: fixed patterns, and values that would be costly to guess.

Besides assignments, access keys and long hexadecimal runs, values that stand where a credential
is expected are rated by how many guesses they would take. The cheapest way to build the value
from common words, dates, repeats, keyboard walks, sequences and single characters is found by
dynamic programming; a value that takes many guesses even so is a secret, a placeholder is not.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketmart.llm.common import Columns, Remembered, map_rows

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
#: A credential's name, a separator, and its value, quoted or up to white space.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|api[_-]?key|credentials?|auth|private[_-]?key)["']?"""
    r"""\s*[:=]\s*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""",
    re.IGNORECASE | re.ASCII,
)
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")

KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
LONGEST_WORD = 16

Span = tuple[int, int, str]


def _neighbours() -> dict[str, set[str]]:
    """Keys next to each key, on its row and the rows above and below."""
    near: dict[str, set[str]] = {}
    for r, row in enumerate(KEYBOARD_ROWS):
        for c, key in enumerate(row):
            around = [(r, c - 1), (r, c + 1), (r - 1, c), (r - 1, c + 1), (r + 1, c - 1), (r + 1, c)]
            near[key] = {KEYBOARD_ROWS[y][x] for y, x in around if 0 <= y < 4 and 0 <= x < len(KEYBOARD_ROWS[y])}
    return near


NEIGHBOURS = _neighbours()


def _runs(value: str, joined: Callable[[str, str], bool]) -> list[int]:
    """For each position, where the run that begins there ends."""
    ends = list(range(1, len(value) + 1))
    for i in range(len(value) - 2, -1, -1):
        if joined(value[i], value[i + 1]):
            ends[i] = ends[i + 1]
    return ends


def _alphabet(character: str) -> int:
    """Characters that a brute-force guess has to try at this place."""
    if character.isdigit():
        return 10
    return 26 if character.isalpha() and character.isascii() else 33 if character.isascii() else 100


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    ``ranks`` has common words in lower case, the commonest first from 1. The work grows in
    proportion to the value's length.
    """
    lower = value.lower()
    repeats = _runs(lower, lambda a, b: a == b)
    walks = _runs(lower, lambda a, b: b in NEIGHBOURS.get(a, ()))
    rising = _runs(lower, lambda a, b: a.isalnum() and ord(b) - ord(a) == 1)
    falling = _runs(lower, lambda a, b: b.isalnum() and ord(a) - ord(b) == 1)
    cost = [0.0] + [math.inf] * len(value)
    for i, here in enumerate(cost[:-1]):
        here = cost[i]

        def reach(end: int, guesses: float) -> None:
            cost[end] = min(cost[end], here + guesses)

        reach(i + 1, math.log10(_alphabet(value[i])))
        for end in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            if rank := ranks.get(lower[i:end]):
                reach(end, math.log10(rank) + (0.3 if value[i:end] != lower[i:end] else 0.0))
        if repeats[i] - i >= 3:
            reach(repeats[i], math.log10(_alphabet(value[i]) * (repeats[i] - i)))
        if walks[i] - i >= 3:
            reach(walks[i], math.log10(47) + (walks[i] - i - 1) * math.log10(2.5))
        for ends in (rising, falling):
            if ends[i] - i >= 3:
                reach(ends[i], math.log10(26 * (ends[i] - i)))
        if value[i].isdigit() and (date := DATE.match(value, i)):
            reach(date.end(), math.log10(365 * 120 if date.end() - i > 4 else 120))
    return cost[-1]


def common_words(vocabulary: str) -> dict[str, int]:
    """Ranks of whole words, from the vocabulary of a public tokenizer that numbers common ones first."""
    with open(vocabulary, encoding="utf-8") as file:
        numbers = json.load(file)["model"]["vocab"]
    words = (piece.removesuffix("</w>") for piece in sorted(numbers, key=numbers.get) if piece.endswith("</w>"))
    ranks: dict[str, int] = {}
    for word in words:
        if len(word) >= 3 and word.isalpha():
            ranks.setdefault(word, len(ranks) + 1)
    return ranks


def pattern_spans(text: str) -> list[Span]:
    """start, end and kind of every assignment, access key and long hexadecimal run."""
    spans = [(m.start(), m.end(), "hex") for m in HEX_RUN.finditer(text)]
    if ":" in text or "=" in text:
        spans += [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    return spans


def listed(spans: list[Span]) -> str:
    """kind:start:end of each span by start and kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_secrets(documents: DataFrame, vocabulary: str, least_cost: float = 8.0) -> DataFrame:
    """Secrets of every document: counts per kind, the patterns' and all spans, and the highest cost.

    A value in a credential's place is added as kind ``guess`` if it takes at least 10 to the
    power ``least_cost`` guesses. Positions are code points, ends exclusive. NULL texts count as
    empty. ``vocabulary`` is the path of the tokenizer file that ranks common words.
    """

    def make():
        ranks = common_words(vocabulary)
        cost = Remembered(lambda value: guess_cost(value, ranks), 50_000)

        def scan(text: str | None) -> tuple:
            text = text or ""
            spans, guessed, highest = pattern_spans(text), [], None
            if ":" in text or "=" in text:
                for match in CREDENTIAL.finditer(text):
                    guesses = cost[match[match.lastindex]]
                    highest = max(guesses, highest or 0.0)
                    if guesses >= least_cost:
                        guessed.append((match.start(match.lastindex), match.end(match.lastindex), "guess"))
            kinds = [kind for _, _, kind in spans]
            return (*(kinds.count(kind) for kind in KINDS[:3]), len(guessed), listed(spans), listed(spans + guessed), highest)

        def apply(rows: Columns) -> Columns:
            found = [scan(text) for text in rows["text"]]
            names = ("n_assign", "n_access", "n_hex", "n_guess", "pattern_spans", "spans", "guess_cost")
            return {"doc_id": rows["doc_id"], **{name: [x[i] for x in found] for i, name in enumerate(names)}}

        return apply

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_guess long, pattern_spans string, spans string, guess_cost double"
    return map_rows(documents.select("doc_id", "text"), make, schema)
