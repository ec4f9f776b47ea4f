"""Chat transcripts rendered for training, without snapshots of unfinished conversations.

A log often holds a conversation several times, once after each turn. Every conversation gets a
rolling hash per prefix of its turns. One whose whole hash is a proper prefix of another is a
snapshot of it and is dropped, and of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import stored


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and turns of the conversations that no other one continues.

    ``turns`` has conv_id, turn, role and text. A turn is equal to another if role and text are,
    and NULL equals NULL. Exactly repeated rows count once; turns that share a number are ordered by
    role and text. Rows without a conv_id belong to no conversation and are left out.
    """
    said = F.struct("turn", "role", "text")
    whole = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_set(said)).alias("turns"))
    rolling = F.aggregate(
        "turns",
        F.array().cast("array<long>"),
        lambda done, turn: F.concat(done, F.array(F.xxhash64(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("long")), turn["role"], turn["role"].isNull(), turn["text"], turn["text"].isNull()))),
    )
    hashed = stored(whole.select("conv_id", "turns", rolling.alias("prefixes")), "conversations")
    ends = hashed.select("conv_id", F.element_at("prefixes", -1).alias("hash"))
    longest = ends.groupBy("hash").agg(F.min("conv_id").alias("conv_id"))
    continued = hashed.select(F.explode(F.slice("prefixes", F.lit(1), F.size("prefixes") - 1)).alias("hash")).distinct()
    kept = longest.join(continued, "hash", "left_anti").select("conv_id")
    return hashed.join(kept, "conv_id", "left_semi").select("conv_id", F.size("turns").alias("n_turns"), "turns")


def render(conversations: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """conv_id, n_turns and text: each turn as start, role, line end, text, end and line end.

    A role that is NULL reads ``unknown``, and a text that is NULL is empty. Marks inside a turn's
    text are broken up with a space, so that no turn can pass for another.
    """

    def one(turn):
        text = F.coalesce(turn["text"], F.lit(""))
        for mark in (start, end):
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[:1]} {mark[1:]}"))
        return F.concat(F.lit(start), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"), text, F.lit(f"{end}\n"))

    return conversations.select("conv_id", "n_turns", F.array_join(F.transform("turns", one), "").alias("text"))
