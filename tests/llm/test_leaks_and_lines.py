"""Changed benchmark items, shared lines against a count in memory, and odd tables.

All texts, items and labels here are made up for the tests.
"""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from marketmart.llm import decontamination, line_dedup, toxicity

SYLLABLES = "ba co di fu ge ha ji ko lu me na po qui ra so tu ve wo xa zu".split()
DOCUMENTS = "doc_id long, text string, source string, n_chars long, places string"


def words(draw, n):
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n))


def test_items_with_a_changed_word_are_found(spark):
    draw = random.Random(9)
    items = [words(draw, draw.randint(15, 59)) for _ in range(120)]
    rows = []
    for i, item in enumerate(items):
        changed, questions = item.split(), item.split()
        changed[draw.randrange(len(changed))] = "different"
        rows.append((i, f"{words(draw, 90)} {' '.join(changed)} {words(draw, 60)}"))
        # The question alone is no leak, nor are an item's words in another order.
        rows.append((1000 + i, f"{words(draw, 50)} {' '.join(questions[: len(questions) * 3 // 4])} {words(draw, 90)}"))
        rows.append((2000 + i, f"{words(draw, 50)} {' '.join(draw.sample(questions, len(questions)))}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(120)} and len(found) >= 0.9 * 120


def expected_text(text, shared):
    lines = (text or "").split("\n")
    kept = [line for line in lines if re.sub(r"\s+", " ", line).strip() not in shared]
    return text if not any(line.strip() for line in kept) else "\n".join(kept)


def test_shared_lines_equal_a_count_of_sites(spark):
    draw = random.Random(4)
    common = {f"common line {i}": draw.sample(range(30), n) for i, n in enumerate((2, 8, 9, 10, 11, 12, 25, 30))}
    rows = []
    for i in range(400):
        site = draw.randrange(30) if i % 3 else 0  # one site has a third of all rows
        lines = [words(draw, 6) for _ in range(draw.randint(0, 3))] + [f" {line}  " for line, sites in common.items() if site in sites]
        text = "\n".join(draw.sample(lines, len(lines)))
        rows.append((i, text, None if i % 50 == 7 else f"site{site}", len(text), "kept"))
    rows += rows[:30] + [(900, None, "site1", None, None), (901, "", "site1", 0, None), (None, "common line 7\nown", "site2", 17, None)]
    sites = defaultdict(set)
    for _, text, source, _, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip() and source:
                sites[re.sub(r"\s+", " ", line).strip()].add(source)
    shared = {line for line, on in sites.items() if len(on) >= 10}
    assert 3 <= len(shared) < len(common)
    found = line_dedup.remove_shared_lines(spark.createDataFrame(rows, DOCUMENTS), min_sites=10)
    expected = []
    for doc_id, text, source, n_chars, places in rows:
        kept = expected_text(text, shared)
        expected.append((doc_id, kept, source, n_chars if kept == text else len(kept), places))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_filters_keep_repeated_rows_and_take_empty_tables(spark):
    draw = random.Random(1)
    item = words(draw, 20)
    rows = [(1, words(draw, 40), "a", 1, None)] * 3 + [(2, f"so {item} so", "a", 1, None)] * 2 + [(3, None, None, None, None), (None, "", "b", 0, "x")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    ordinary = [row for row in rows if row[0] != 2]
    assert sorted(map(tuple, decontamination.without_leaks(docs, benchmark).collect()), key=str) == sorted(ordinary, key=str)
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(rows)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    assert sorted(map(tuple, toxicity.keep_ordinary(docs, model).collect()), key=str) == sorted(rows, key=str)
    for empty in (decontamination.without_leaks(docs.limit(0), benchmark), toxicity.keep_ordinary(docs.limit(0), model)):
        assert empty.isEmpty() and empty.columns == docs.columns
