"""Packing of tokenized documents into sequences of fixed length by a grouping genetic algorithm.

A candidate solution is a set of bins. Crossover puts whole well-filled bins of one solution into
another, removes the bins that hold the same pieces, and places the displaced pieces again by best
fit. Pieces are dealt out to islands of bounded size, which evolve on their own. Well-filled bins
are final; the pieces of the others move on to fewer islands, together with the elite of all
islands: the combinations of lengths that filled bins best.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmart.llm.common import Columns, map_rows, stored

#: How a byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Bins = list[list[int]]
#: Islands hold about so many pieces, and pass on so many elite combinations.
ISLAND = 4096
ELITE = 256
#: Words whose ids a task remembers before it starts afresh.
CACHED_WORDS = 250_000


def _ranked(model: Tokenizer) -> tiktoken.Encoding:
    """The same byte-level vocabulary for tiktoken, which encodes new words several times faster.

    In the tokenizer's file, printable Latin-1 bytes stand for themselves and the others for the
    characters from 256 on; a piece's id is its rank.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    pieces = model.get_vocab(with_added_tokens=False)
    ranks = {bytes(byte_of[c] for c in piece): number for piece, number in pieces.items() if set(piece) <= byte_of.keys()}
    special = {token.content for token in model.get_added_tokens_decoder().values()}
    for token in special:
        ranks.pop(token.encode(), None)
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encoder(tokenizer: str):
    """A function from texts to their ids, each as little-endian unsigned 32-bit bytes.

    Where a single space stands between two other characters, the tokenizer always cuts before
    it, so each word is encoded once and remembered. Texts with other white space than single
    spaces and line ends, or with a special token's beginning, are encoded whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    model = Tokenizer.from_file(tokenizer)
    special = [token.content for token in model.get_added_tokens_decoder().values()]
    ranked = _ranked(model)
    line_end = model.encode("\n", add_special_tokens=False).ids[0]
    first = {"\n": np.array([line_end], dtype="<u4").tobytes(), "": b""}
    known = dict(first)

    def learn(words: list[str]) -> None:
        """Encode many words in one text, a line for each, and cut its ids at the line ends."""
        for start in range(0, len(words), 2000):
            part = words[start : start + 2000]
            ids = np.array(ranked.encode_ordinary("\n".join([*part, "x"])), dtype="<u4")
            cuts, data = (4 * np.flatnonzero(ids == line_end)).tolist(), ids.tobytes()
            known.update(zip(part, (data[a:b] for a, b in zip([0, *(cut + 4 for cut in cuts)], cuts))))

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def apply(texts: list[str]) -> list[bytes]:
        out: list = [None] * len(texts)
        parts: dict[int, list[str]] = {}
        for i, text in enumerate(texts):
            if not any(token in text for token in special):
                # A line end keeps its own place as a part; a word after a space keeps the space.
                words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
                if "\0" not in text and _plain(text):
                    parts[i] = words
        needed = {word for words in parts.values() for word in words}
        if len(known) > CACHED_WORDS:
            known.clear()
            known.update(first)
        learn(list(needed.difference(known)))
        for i, words in parts.items():
            out[i] = b"".join([known[word] for word in words])
        whole = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(whole, encode([texts[i] for i in whole])):
            out[i] = ids
        return out

    return apply


def _plain(text: str) -> bool:
    """Whether every white space is a single space or line end between two other characters."""
    return " ".join(text.split()) == text.replace("\n", " ")


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length and ids_crc32.

    A document is its text's ids and then ``end_id``; NULL texts are empty. Only documents longer
    than ``capacity`` are cut, so that all pieces but the first are full. ids_crc32 is the checksum
    of the ids as little-endian unsigned 32-bit integers, which the column ids holds if asked for.
    """

    def make():
        encode, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()

        def apply(rows: Columns) -> Columns:
            out = []
            for doc_id, ids in zip(rows["doc_id"], encode([text or "" for text in rows["text"]])):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a : 4 * b]
                    out.append((doc_id, piece, a, b - a, zlib.crc32(part), part if with_ids else None))
            return {name: [x[i] for x in out] for i, name in enumerate(names)}

        return apply

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 6 if with_ids else 5]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return map_rows(documents.select("doc_id", "text"), make, schema)


def best_fit(pieces: Iterable[int], lengths: list[int], bins: Bins, capacity: int) -> Bins:
    """Put each piece into the fullest bin that has room, or a new one. Changes and returns ``bins``."""
    free: dict[int, Bins] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room for exactly r
    for one in bins:
        if room := capacity - sum(lengths[i] for i in one):
            free[room].append(one)
            rooms |= 1 << room
    for i in pieces:
        length = lengths[i]
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            one = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            one, room = [], capacity
            bins.append(one)
        one.append(i)
        if room := room - length:
            free[room].append(one)
            rooms |= 1 << room
    return bins


def crossover(receiver: Bins, giver: Bins, lengths: list[int], capacity: int, chance: random.Random) -> Bins:
    """A solution with some of the giver's full bins and what they leave of the receiver's."""
    full = [one for one in giver if sum(lengths[i] for i in one) == capacity]
    given = [one for one in full if chance.random() < 0.5]
    taken = {i for one in given for i in one}
    kept, displaced = [list(one) for one in given], []
    for one in receiver:
        if taken.isdisjoint(one):
            kept.append(list(one))
        else:
            displaced += [i for i in one if i not in taken]
    # The emptiest kept bins are opened too, so that the displaced pieces find new company.
    kept.sort(key=lambda one: -sum(lengths[i] for i in one))
    for _ in range(min(len(kept) - len(given), 3)):
        displaced += kept.pop()
    displaced.sort(key=lambda i: (-lengths[i], i))
    return best_fit(displaced, lengths, kept, capacity)


def evolve(lengths: list[int], capacity: int, elite: list[tuple[int, ...]], seed: int, generations: int = 12) -> Bins:
    """Bins of piece numbers for one island. Stops early when no solution can have fewer bins."""
    chance, least = random.Random(seed), math.ceil(sum(lengths) / capacity)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))

    def value(bins: Bins) -> tuple:
        return len(bins), -sum(sum(lengths[i] for i in one) ** 2 for one in bins)

    population = [best_fit(order, lengths, [], capacity)]
    if elite and len(population[0]) > least:
        by_length: dict[int, list[int]] = defaultdict(list)
        for i in order:
            by_length[lengths[i]].append(i)
        settled = []
        for combination in elite:
            need = Counter(combination)
            while all(len(by_length[length]) >= n for length, n in need.items()):
                settled.append([by_length[length].pop() for length in combination])
        rest = sorted((i for left in by_length.values() for i in left), key=lambda i: (-lengths[i], i))
        population.append(best_fit(rest, lengths, settled, capacity))
    while len(population) < 4 and len(min(population, key=value)) > least:
        mixed = sorted(order, key=lambda i: -lengths[i] * chance.uniform(0.7, 1))
        population.append(best_fit(mixed, lengths, [], capacity))
    for _ in range(generations):
        population.sort(key=value)
        if len(population[0]) <= least:
            break
        receiver, giver = chance.sample(population, 2)
        population[-1] = crossover(receiver, giver, lengths, capacity, chance)
    return min(population, key=value)


def pack(pieces: DataFrame, capacity: int = 1024, island: int = ISLAND, filled: float = 0.98) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32; from storage) with sequence_id and offset.

    Each sequence holds at most ``capacity`` ids, without gaps from offset 0. Full pieces are
    sequences of their own. On each island, the emptiest bins that are filled to less than
    ``filled``, a quarter of all at most, are opened and packed again on fewer islands, until one
    island is left. Repeated rows are packed as often as they
    occur.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    whole = pieces.filter(F.col("length") == capacity).select(
        *columns, F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    left, out = pieces.filter(F.col("length") < capacity).select(*columns), [whole]
    elite: list[tuple[int, ...]] = []
    round_number = 0
    while (count := left.count()) > 0:
        islands = math.ceil(count / island)
        last, round_number = islands == 1, round_number + 1
        packed = stored(_evolved(left, islands, capacity, elite, round_number, 0.0 if last else filled), "packed")
        out.append(packed.filter("final").select(*columns, "sequence_id", "offset"))
        if last:
            break
        left = packed.filter("NOT final").select(*columns)
        bins = packed.filter("final").groupBy("sequence_id").agg(F.sort_array(F.collect_list("length"), False).alias("lengths"))
        best = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b) == capacity
        common = bins.filter(best).groupBy("lengths").count().orderBy(F.desc("count"), "lengths").limit(ELITE)
        elite = [tuple(row.lengths) for row in common.collect()]
    result = out[0]
    for one in out[1:]:
        result = result.union(one)
    return result


def _evolved(left: DataFrame, islands: int, capacity: int, elite: list, round_number: int, filled: float) -> DataFrame:
    """One round: the pieces of every island in bins, final where well filled."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        lengths = rows["length"].tolist()
        order, sequence, offset, final = [], [], [], []
        # Sequence numbers of full pieces stay below 2**62.
        first = (1 << 62) + (round_number << 54) + (int(key[0]) << 20)
        bins = sorted(evolve(lengths, capacity, elite, int(key[0])), key=lambda one: sum(lengths[i] for i in one))
        for number, one in enumerate(bins):
            at = 0
            done = number >= len(bins) // 4 or sum(lengths[i] for i in one) >= filled * capacity
            for i in one:
                order.append(i)
                sequence.append(first + number)
                offset.append(at)
                final.append(done)
                at += lengths[i]
        return rows.iloc[order].assign(sequence_id=sequence, offset=offset, final=final).drop(columns="island")

    # Dealing by row number fills islands evenly, whatever the ids. The rows are read from storage,
    # so a repeated task numbers them alike.
    dealt = left.withColumn("island", F.pmod(F.monotonically_increasing_id(), F.lit(islands)))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, final boolean"
    return dealt.groupBy("island").applyInPandas(run, schema)
