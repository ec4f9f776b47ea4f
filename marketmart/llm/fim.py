"""Fill-in-the-middle examples: a text's middle is moved to its end, behind markers.

A text is cut between units, which are words with the white space before them. Units are counted in
blocks of fixed length, and a Fenwick tree over the blocks holds sums of units and characters.
Descending the tree by halving steps finds the block of a cut; only that block is then searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
UNITS = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
#: Characters of a block.
BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _sum(sums: Column, field: str) -> Column:
    return F.aggregate(sums, F.lit(0).cast("long"), lambda total, x: total + x[field])


def _with_tree(texts: DataFrame) -> DataFrame:
    """``texts`` with blocks, the pieces of its column text, units, their number in the whole text,
    and tree.

    Node i of the tree has the units that end in a run of blocks, and the characters of those blocks.
    The run ends at block i, and its length is the lowest set bit of i.
    """
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    texts = texts.withColumn("blocks", blocks)
    # A word ends where white space or the text's end follows, which only the next block may show.
    nexts = F.concat(F.transform(F.slice("blocks", 2, F.size("blocks")), lambda block: F.left(block, F.lit(1))), F.array(F.lit(" ")))
    word_ends = F.lit(f"[^{SPACE}](?=[{SPACE}])")
    counts = F.zip_with(
        "blocks",
        nexts,
        lambda block, after: F.struct(
            F.regexp_count(F.concat(block, after), word_ends).cast("long").alias("units"), F.length(block).cast("long").alias("chars")
        ),
    )
    texts = texts.withColumn("counts", F.slice(counts, 1, F.size("blocks")))
    # White space at the text's end is a unit of its own.
    last = F.right("text", F.lit(1)).rlike(f"[{SPACE}]").cast("long")

    def node(i: Column) -> Column:
        length = i.bitwiseAND(-i)
        run = F.slice("counts", i - length + 1, length)
        final = F.when(i == F.size("counts"), last).otherwise(0)
        return F.struct((_sum(run, "units") + final).alias("units"), _sum(run, "chars").alias("chars"))

    tree = F.when(F.size("counts") > 0, F.transform(F.sequence(F.lit(1), F.size("counts")), node))
    return texts.withColumns({"tree": tree, "units": _sum(F.col("counts"), "units") + last}).drop("counts")


def _block_of(unit: Column) -> Column:
    """The blocks before the one in which the unit of that number ends, the characters in them, and
    how many units further on it ends."""
    steps = F.transform(F.sequence(F.floor(F.log2(F.size("tree"))).cast("int"), F.lit(0), F.lit(-1)), lambda k: F.call_function("shiftleft", F.lit(1), k))
    start = F.struct(F.lit(0).alias("block"), F.lit(0).cast("long").alias("chars"), unit.cast("long").alias("left"))

    def descend(at: Column, step: Column) -> Column:
        node = F.get("tree", at["block"] + step - 1)
        further = F.struct((at["block"] + step).alias("block"), (at["chars"] + node["chars"]).alias("chars"), (at["left"] - node["units"]).alias("left"))
        return F.when(node["units"] < at["left"], further).otherwise(at)

    return F.when(unit > 0, F.aggregate(steps, start, descend))


def _characters(at: Column) -> Column:
    """The characters before the end of the unit that ``at`` leads to."""
    local = F.slice(F.regexp_extract_all(F.get("blocks", at["block"]), F.lit(UNITS), F.lit(0)), 1, at["left"].cast("int"))
    return F.coalesce(at["chars"] + F.length(F.array_join(local, "")), F.lit(0).cast("long"))


def fill_in_middle(documents: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``documents`` with example, form, units, prefix_chars and middle_chars.

    ``percent`` of the texts are cut at two places drawn from a hash of ``seed`` and doc_id, each
    between two units or at an end. The example of form psm is <P>prefix<S>suffix<M>middle. Of those
    cut, ``suffix_first`` percent have the form spm, which is <S>suffix<P>prefix<M>middle. All others,
    empty texts and texts that hold a marker have the form plain: their example is the text as it is,
    and the numbers of characters are NULL. A NULL text counts as empty, and all rows are kept.
    Columns that have the name of an added one are replaced.
    """
    added = ("example", "form", "units", "prefix_chars", "middle_chars")
    kept = [c for c in documents.columns if c not in added]
    text = F.coalesce("text", F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.transform(F.array(*[F.substring(drawn, 8 * i + 1, 8) for i in range(4)]), lambda part: F.conv(part, 16, 10).cast("long"))
    texts = _with_tree(documents.select(F.struct(*kept).alias("row"), text.alias("text"), draws.alias("draws")))

    cuts = [F.get("draws", i) % (F.col("units") + 1) for i in (F.lit(0), F.lit(1))]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.get("draws", F.lit(2)) % 100 >= percent)
    form = F.when(plain, "plain").when(F.get("draws", F.lit(3)) % 100 < suffix_first, "spm").otherwise("psm")
    texts = texts.withColumns({"form": form, "first": F.least(*cuts), "second": F.greatest(*cuts)})
    moved = F.col("form") != "plain"
    texts = texts.withColumns({c: F.when(moved, _block_of(F.col(c))) for c in ("first", "second")})
    texts = texts.withColumns({c: F.when(moved, _characters(F.col(c)).cast("int")) for c in ("first", "second")})
    prefix = F.left("text", F.col("first"))
    middle = F.substring("text", F.col("first") + 1, F.col("second") - F.col("first"))
    suffix = F.substring("text", F.col("second") + 1, F.length("text"))
    example = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    return texts.select(
        "row.*",
        example.alias("example"),
        "form",
        "units",
        F.col("first").cast("long").alias("prefix_chars"),
        (F.col("second") - F.col("first")).cast("long").alias("middle_chars"),
    )


def restore(example: Column, form: Column) -> Column:
    """The text that an example of a form was made from."""
    middle = F.substring_index(example, MIDDLE, -1)
    first = F.substring_index(F.substring_index(example, MIDDLE, 1), SUFFIX, -1)
    psm = F.concat(F.substring(F.substring_index(example, SUFFIX, 1), F.lit(len(PREFIX) + 1), F.length(example)), middle, first)
    before = F.substring_index(F.substring_index(example, MIDDLE, 1), PREFIX, -1)
    spm = F.concat(before, middle, F.substring(F.substring_index(example, PREFIX, 1), F.lit(len(SUFFIX) + 1), F.length(example)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(example)
