"""Shards, the manifest and fill-in-the-middle examples against plain Python on small odd tables."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from marketmart.llm import fim, merkle, shards

DOCUMENTS = "doc_id long, text string, source string, place string"
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def documents(spark):
    """Made-up texts: copies, repeated rows, one far longer than the rest, blanks, none."""
    draw = random.Random(5)
    rows = [(i, "copy of a text", "hot", "kept") for i in range(60)]
    rows += [(100 + i, "wörd 𝒳\n" * draw.randrange(1, 9), draw.choice(["a", "b", "ä", None]), "kept") for i in range(60)]
    rows += [(7, "copy of a text", "hot", "kept")] * 3
    rows += [(300, "long " * 700, "a", "kept"), (301, None, "lone", None), (302, "", "b", None), (303, " \n\t ", "b", None)]
    draw.shuffle(rows)
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("count", [1, 4, 50])
def test_shards_are_contiguous_and_balanced(spark, count):
    texts = documents(spark)
    found = shards.balanced_shards(texts, count, shards.text_size(F.col("text")), [F.col("doc_id")])
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    rows = sorted(found.collect(), key=lambda row: (row.shard, row.slot))
    assert sorted(row.doc_id for row in rows) == sorted(row.doc_id for row in texts.collect())
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    sizes = [len((row.text or "").encode()) + 1 for row in rows]
    before, total, slots = 0, sum(sizes), {}
    for row, size in zip(rows, sizes):
        assert row.shard == (2 * before + size) * count // (2 * total)
        assert row.slot == slots.get(row.shard, 0)
        slots[row.shard] = row.slot + 1
        before += size


def test_shards_are_written_in_order(spark, scratch):
    found = shards.balanced_shards(documents(spark), 4, shards.text_size(F.col("text")), [F.col("doc_id")])
    shards.write_shards(found, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(back.select(*found.columns).collect(), key=str) == sorted(found.collect(), key=str)


def expected_tree(nodes, arity):
    """The root over ``nodes``, and for each of them what is hashed before and after it on the way."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // arity * arity :][:arity]
            paths[leaf].append(("".join(run[: i % arity]), "".join(run[i % arity + 1 :])))
        nodes = [sha("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)]
        at = [i // arity for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_trees_built_in_memory(spark, arity):
    leaf = merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = merkle.build_manifest(documents(spark).drop("place"), F.col("source"), F.col("doc_id"), leaf, arity)
    found = found.withColumns({"folded": merkle.fold(F.col("leaf"), F.col("path")), "other": merkle.fold(F.lit("x"), F.col("path"))})
    rows = found.collect()

    groups = {}
    for row in rows:
        values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.text)]
        assert row.leaf == sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        groups.setdefault(row.source, []).append((row.doc_id, row.leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: expected_tree([leaf for _, leaf in sorted(groups[name])], arity) for name in names}
    root, upper = expected_tree([trees[name][0] for name in names], arity)
    expected = sorted(
        (doc_id, leaf, trees[name][0], path + above)
        for name, above in zip(names, upper)
        for (doc_id, leaf), path in zip(sorted(groups[name]), trees[name][1])
    )
    assert len(rows) == 127
    assert sorted((row.doc_id, row.leaf, row.subroot, [tuple(step) for step in row.path]) for row in rows) == expected
    assert {row.root for row in rows} == {row.folded for row in rows} == {root}
    assert root not in {row.other for row in rows}


def test_one_row_is_its_own_root(spark):
    row = merkle.build_manifest(spark.range(1), F.lit(None).cast("string"), F.col("id"), F.lit("leaf")).first()
    assert (row.leaf, row.subroot, row.root, row.path) == ("leaf", "leaf", "leaf", [])


def test_empty_tables_give_empty_results(spark):
    none = documents(spark).filter("doc_id < 0")
    assert shards.balanced_shards(none, 3, shards.text_size(F.col("text")), [F.col("doc_id")]).isEmpty()
    assert merkle.build_manifest(none, F.col("source"), F.col("doc_id"), F.sha2("text", 256)).isEmpty()
    assert fim.fill_in_middle(none).isEmpty()


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_examples_equal_cuts_between_units(spark, monkeypatch, block):
    monkeypatch.setattr(fim, "BLOCK", block)
    odd = ["a", " a", "a ", "a<P>b c", "<S", "x <", "   b\x0b\x0cc\x1f", "𝒳𝒳 𝒳\n\n", "\r\n"]
    texts = documents(spark).withColumnRenamed("place", "form").union(
        spark.createDataFrame([(400 + i, odd[i % len(odd)], None, None) for i in range(90)], DOCUMENTS)
    )
    found = fim.fill_in_middle(texts, percent=90).withColumn("restored", fim.restore(F.col("example"), F.col("form"))).collect()
    assert len(found) == texts.count()
    for row in found:
        text, drawn = row.text or "", sha(f"42:{row.doc_id}")
        units, draws = UNITS.findall(text), [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
        prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            expected = ("plain", text, None, None)
        elif draws[3] % 100 < 80:
            expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
        else:
            expected = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle))
        assert (row.form, row.example, row.prefix_chars, row.middle_chars) == expected
        assert (row.units, row.restored) == (len(units), text)
    assert {row.form for row in found} == {"plain", "psm", "spm"}
