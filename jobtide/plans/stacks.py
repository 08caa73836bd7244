"""Technology stacks: the largest sets of technologies that many offers require together.

A set is reported if adding any technology would lose offers, so no stack is
repeated through its parts. Listing every frequent set first would explode on
long tag lists, so only such closed sets are ever built.

Frequent technologies stand in one order, the rarest first. Offers are dealt
into prefix trees: the tree of a prefix holds the offers that require all of
it, and yields the stacks whose first technologies are that prefix. As rare
ones come first, a common technology owns few stacks. A tree with too many
distinct offers for one task is split by the next technology of its prefix;
its own prefix is then judged by counts that Spark adds up across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.current import current_offers
from jobtide.operators.ranking import checkpoint_dir

SMALLEST = 3
#: Distinct sets of technologies that one task searches at a time.
ROOM = 20_000


def closed_sets(held: np.ndarray, weights: np.ndarray, need: int, prefix: int = 0) -> Iterator[tuple[list[int], int]]:
    """Closed sets of columns of ``held`` (row, column) with a weight of ``need`` or more, and that weight.

    All rows hold the first ``prefix`` columns of the wanted sets, given as
    the lowest bits of the search: sets with another column up to there are left out.
    """
    table = held.astype(np.float64)  # whole numbers, exact up to 2**53

    def common(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        counts, total = weights[rows] @ table[rows], weights[rows].sum()
        return counts == total, counts, total

    everything = np.arange(len(held))
    closure, counts, total = common(everything)
    if total < need:
        return
    waiting = [(everything, closure, counts, total, prefix)]
    while waiting:
        rows, closure, counts, total, start = waiting.pop()
        yield np.flatnonzero(closure).tolist(), int(total)
        for column in range(start, held.shape[1]):
            if closure[column] or counts[column] < need:
                continue
            fewer = rows[held[rows, column]]
            wider, inside, weight = common(fewer)
            if (wider[:column] == closure[:column]).all():  # else the set belongs to an earlier column
                waiting.append((fewer, wider, inside, weight, column + 1))


def _search(trees: DataFrame, order: list[str], need: int) -> DataFrame:
    """``(technologies, n_offers)``: the stacks of each prefix tree of ``trees(prefix, tags, n)``, a tree per task."""
    place = {name: i for i, name in enumerate(order)}

    def search(tree: pd.DataFrame) -> pd.DataFrame:
        prefix = [place[name] for name in tree["prefix"].iloc[0]]
        held = np.zeros((len(tree), len(order)), bool)
        for row, tags in zip(held, tree["tags"]):
            row[[place[name] for name in tags]] = True
        used = np.flatnonzero(held.any(0))
        start = int(np.searchsorted(used, prefix[-1], "right")) if prefix else 0
        rows = []
        for columns, weight in closed_sets(held[:, used], tree["n"].to_numpy(np.float64), need, start):
            if [int(i) for i in used[columns] if prefix and i <= prefix[-1]] != prefix:
                break  # all offers of the tree share an earlier technology, which owns its stacks
            if len(columns) >= SMALLEST:
                rows.append(([order[i] for i in used[columns]], weight))
        return pd.DataFrame(rows, columns=["technologies", "n_offers"])

    return trees.groupBy("prefix").applyInPandas(search, "technologies array<string>, n_offers long")


def technology_stacks(history: DataFrame, min_percent: float = 1, room: int = ROOM, current: DataFrame | None = None) -> DataFrame:
    """``(technologies, n_technologies, n_offers, share)`` of every stack of three or more technologies.

    A stack is required together by at least ``min_percent`` percent of the
    current offers that name a technology, and by more than any larger set
    that holds it. NULL and empty tags don't count, nor do order and repetition.
    """
    spark = history.sparkSession
    checkpoint_dir(spark)
    current = current if current is not None else current_offers(history, ["technologies_required"])
    named = F.array_except("technologies_required", F.array(F.lit(""), F.lit(None).cast("string")))
    offers = current.select(F.array_sort(named).alias("tags")).where(F.size("tags") > 0) \
        .groupBy("tags").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = offers.agg(F.sum("n")).first()[0] or 0
    need = max(1, math.ceil(Fraction(str(min_percent)) * total / 100))
    # At most 100 / min_percent times the mean number of tags of an offer.
    frequent = offers.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= need).orderBy("n", "tag").collect()
    order = [row["tag"] for row in frequent]

    ordered = F.array_intersect(F.lit(order) if order else F.array().cast("array<string>"), F.col("tags"))
    trees = offers.select(F.array().cast("array<string>").alias("prefix"), ordered.alias("tags"), "n") \
        .where(F.size("tags") >= SMALLEST).groupBy("prefix", "tags").agg(F.sum("n").alias("n")).checkpoint()
    found = None
    while True:
        sizes = trees.groupBy("prefix").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("of")).where(F.col("of") >= need)
        large = sizes.where(F.col("sets") > room).select("prefix", "of").checkpoint()
        small = trees.join(sizes.where(F.col("sets") <= room).select("prefix"), "prefix", "left_semi")
        stacks = _search(small, order, need)
        found = stacks if found is None else found.union(stacks)
        if large.isEmpty():
            break
        counts = trees.select("prefix", F.explode("tags").alias("tag"), "n").groupBy("prefix", "tag").agg(F.sum("n").alias("n")) \
            .where(F.col("n") >= need).join(large, "prefix").groupBy("prefix", "of") \
            .agg(F.collect_list("tag").alias("next"), F.count(F.when(F.col("n") == F.col("of"), 1)).alias("common")).checkpoint()
        # The prefix itself is closed if its offers have nothing else in common.
        own = counts.where((F.size("prefix") >= SMALLEST) & (F.col("common") == F.size("prefix")))
        found = found.union(own.select("prefix", "of"))
        after = F.when(F.size("prefix") > 0, F.array_position("tags", F.element_at("prefix", -1)) + 1).otherwise(1).cast("int")
        later = F.array_intersect(F.slice("tags", after, F.size("tags")), F.col("next"))
        trees = trees.join(counts.select("prefix", "next"), "prefix").select("prefix", "tags", "n", F.explode(later).alias("tag")) \
            .select(F.concat("prefix", F.array("tag")).alias("prefix"), "tags", "n").checkpoint()
    return found.select(F.array_sort("technologies").alias("technologies"), F.size("technologies").alias("n_technologies"),
                        "n_offers", (F.col("n_offers") / F.lit(max(total, 1))).alias("share"))
