"""A manifest of a dataset as a tree of hashes, with a proof for every row.

Every row is hashed to a leaf. Within a group, runs of successive nodes are hashed to their parent
until one node is left, the group's root; the groups' roots form a tree in the same way. Whoever
holds only the root of all can check a single row by the hashes of its siblings on the way up.

Nodes are numbered, so a node's siblings have numbers that follow from its own. Every level joins
the nodes with themselves on these numbers, and the first node of each run gives the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import stored
from marketmart.llm.ordering import with_places


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """The leaf of a row: every value with its length in bytes before it, so that values can't run
    into one another, and - for NULL."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _climb(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the leaves up, and the root of every tree.

    ``nodes`` has tree, place, nodes (how many the tree has), hash and any other columns. A level
    has what is hashed before (left) and after (right) each of its nodes instead of their hash.
    Each root has tree, level and hash.
    """
    most = nodes.agg(F.max("nodes")).first()[0] or 1
    levels, roots = [], None
    while True:
        nodes = nodes.withColumn("slot", (F.col("place") % arity).cast("int"))
        found = nodes
        for offset in range(1, arity):
            other = nodes.select(F.col("tree").alias("t"), F.col("place").alias("p"), F.col("hash").alias(f"hash_{offset}"))
            sibling = F.col("place") - F.col("slot") + (F.col("slot") + offset) % arity
            found = found.join(other, (F.col("tree") == F.col("t")) & (sibling == F.col("p")), "left").drop("t", "p")
        # Counting on from a node reaches those after it first and then, from slot 0, those before.
        siblings = [(F.col("slot") + o < arity, F.col(f"hash_{o}")) for o in range(1, arity)]
        left = F.concat_ws("", *[F.when(~after, sibling) for after, sibling in siblings])
        right = F.concat_ws("", *[F.when(after, sibling) for after, sibling in siblings])
        level = stored(found.select(*nodes.columns, left.alias("left"), right.alias("right")), "tree_level")
        tops = level.filter("nodes = 1").select("tree", F.lit(len(levels)).alias("level"), "hash")
        roots = tops if roots is None else roots.union(tops)
        levels.append(level.drop("slot", "hash"))
        if most == 1:
            return levels, roots
        most = -(-most // arity)
        nodes = level.filter("nodes > 1 AND slot = 0").select(
            "tree",
            F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("nodes") / arity).alias("nodes"),
            digest(F.col("hash"), F.col("right")).alias("hash"),
        )


def _descend(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """Every leaf with its subroot and path, the steps from it to the root of all.

    ``tops`` has tree, level and subroot of each tree, and path, the steps from there on.
    """
    paths = None
    for number in reversed(range(len(levels))):
        # A tree's root takes the path of the tree; every other node continues that of its parent.
        above = tops.filter(F.col("level") == number).select("tree", F.lit(0).cast("long").alias("place"), "subroot", "path")
        if paths is not None:
            above = above.union(paths.select("tree", "place", "subroot", "path"))
        above = above.withColumnsRenamed({"tree": "t", "place": "p"})
        level = levels[number]
        up = (F.col("tree") == F.col("t")) & (F.floor(F.col("place") / arity) == F.col("p"))
        step = F.array(F.struct("left", "right"))
        path = F.when(F.col("nodes") > 1, F.concat(step, F.col("path"))).otherwise(F.col("path"))
        paths = level.join(above, up).withColumn("path", path).drop("t", "p", "left", "right", "nodes")
    return paths


def build_manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, arity: int = 3) -> DataFrame:
    """``rows`` with leaf, subroot (the root of the row's group), root and path.

    Leaves stand in ascending ``order`` within their group, and groups in ascending order with NULL
    first. A run has ``arity`` nodes; the last one may have fewer, even one, and is hashed as well.
    A group of one row has its leaf as root, and so has the whole if there is one group. ``path``
    lists, from the leaf up, what is hashed before (left) and after (right) the node on each level.

    Rows that tie are ordered by their leaf, so the root is the same every time. An empty table gives
    an empty result. All columns are shuffled several times, so give only those that are needed.
    Columns named leaf, subroot, root or path are replaced.
    """
    kept = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "path")]
    hashed = rows.select(F.struct(*kept).alias("row"), group.alias("key"), order.alias("order"), leaf.alias("hash"))
    leaves = stored(with_places(hashed, [F.col("key"), F.col("order"), F.col("hash")]), "leaves")
    groups = leaves.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("nodes"))
    groups = stored(with_places(groups, [F.col("key")]).withColumnsRenamed({"key": "k", "place": "tree"}), "groups")
    numbered = leaves.join(groups.drop("before"), F.col("key").eqNullSafe(F.col("k")))
    numbered = numbered.select("tree", (F.col("place") - F.col("first")).alias("place"), "nodes", "hash", "row", F.col("hash").alias("leaf"))

    levels, subroots = _climb(stored(numbered, "leaves"), arity)
    whole = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("nodes"), "hash", F.col("level").alias("ends"), F.col("hash").alias("top"))
    upper, root = _climb(whole, arity)
    found = root.select("hash").first()
    steps = F.array().cast("array<struct<left:string,right:string>>")
    start = root.select("tree", "level", F.col("hash").alias("subroot"), steps.alias("path"))
    tops = _descend(upper, start, arity)
    tops = stored(tops.select(F.col("place").alias("tree"), F.col("ends").alias("level"), F.col("top").alias("subroot"), "path"), "subroots")
    proven = _descend(levels, tops, arity)
    return proven.select("row.*", "leaf", "subroot", F.lit(found and found[0]).alias("root"), "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; equal to the manifest's if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(path: Column) -> Column:
    """The hashes of a path in order, put together."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
