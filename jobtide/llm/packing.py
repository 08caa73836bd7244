"""Packing of documents into training sequences of several permitted lengths.

Best fit, longest pieces first: a piece goes where it leaves the least room. If
it fits nowhere, the permitted length is opened whose best filling from what is
left costs least per token. In the end each sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.bpe import token_lengths
from jobtide.operators.ranking import checkpoint_dir

#: Documents that one task packs at a time.
GROUP = 50_000
SCHEMA = ("bin_id string, capacity int, used int, "
          "pieces array<struct<doc_id: long, start: long, length: int>>")


def _room_left(waiting: int, room: int) -> int:
    """What stays empty of ``room`` when the longest waiting length that fits is put in, again and again."""
    while room and (fitting := waiting & ((1 << (room + 1)) - 2)):
        room -= fitting.bit_length() - 1
    return room


def pack(pieces: list[tuple[int, int, int]], capacities: tuple[int, ...], overhead: int,
         attention: int) -> list[tuple[int, list]]:
    """``(capacity, pieces)`` of each sequence; pieces are ``(doc_id, start, length)``, none above the largest capacity."""
    sizes = sorted(capacities)
    count = Counter(piece[2] for piece in pieces)
    waiting = sum(1 << length for length in count)  # bit n: a piece of n tokens waits
    rooms, open_rooms, bins = defaultdict(list), 0, []  # bit n: a sequence has room for n tokens
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        length = piece[2]
        count[length] -= 1
        if not count[length]:
            waiting &= ~(1 << length)
        if fitting := open_rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            index = rooms[room].pop()
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        else:
            def cost(size: int) -> float:
                return (overhead + size + size * size / attention) / max(1, size - _room_left(waiting, size - length))

            room = min((size for size in sizes if size >= length), key=cost)
            index = len(bins)
            bins.append([])
        bins[index].append(piece)
        rooms[room - length].append(index)
        open_rooms |= 1 << (room - length)
    return [(next(size for size in sizes if size >= sum(p[2] for p in held)), held) for held in bins]


def pack_documents(lengths: DataFrame, capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192),
                   overhead: int = 64, attention: int = 32_768) -> DataFrame:
    """``(bin_id, capacity, used, pieces)`` for all of ``lengths(doc_id, length)``, one row per sequence.

    A document longer than the largest capacity is cut into pieces of that
    size and a rest; ``start`` is where a piece begins in its document. Null
    and negative lengths count as 0; documents without tokens take no room
    but are still listed. Rows without an id are left out. A sequence of n tokens costs
    ``overhead + n + n * n / attention``, as attention makes long sequences
    dearer. Repeated rows are packed as often as they come.
    """
    most = max(capacities)
    sized = lengths.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0)).alias("length"))
    # The cut is explicit so that one enormous document spreads over many groups.
    last = F.greatest(F.expr(f"(length - 1) div {most}"), F.lit(0))
    pieces = sized.select("doc_id", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part")) \
        .select("doc_id", (F.col("part") * most).alias("start"),
                F.least(F.col("length") - F.col("part") * most, F.lit(most)).cast("int").alias("length"))
    groups = lengths.count() // GROUP + 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        held = list(zip(rows["doc_id"].tolist(), rows["start"].tolist(), rows["length"].tolist()))
        return pd.DataFrame([
            (f"{key[0]}-{i}", size, sum(p[2] for p in bin_), [{"doc_id": d, "start": s, "length": n} for d, s, n in bin_])
            for i, (size, bin_) in enumerate(pack(held, capacities, overhead, attention))], columns=["bin_id", "capacity", "used", "pieces"])

    return dealt.groupBy("group").applyInPandas(run, SCHEMA)


def pack_texts(docs: DataFrame, definition: str) -> DataFrame:
    """:func:`pack_documents` for ``docs(doc_id, text)``, measured in tokens of the ``tokenizer.json`` given as text."""
    checkpoint_dir(docs.sparkSession)
    return pack_documents(token_lengths(docs, definition).checkpoint())  # read twice, encoded once
