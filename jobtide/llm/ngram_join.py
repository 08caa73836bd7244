"""Groups of near-duplicate texts by an exact Jaccard join on word n-grams, with signature trees.

1. Texts with equal n-gram sets count as one.
2. Two sets that are similar enough share one of their rarest n-grams (those
   that fewest texts have). Sets connected through such n-grams form a block;
   most texts have none in common with another and are done. Blocks too large
   for one task are formed anew by the rarity of all their n-grams, which takes
   apart texts that only share a template or a passage.
3. Inside a block, sets hang in a tree whose nodes know the bits set by any
   n-gram below them and the range of set sizes. Pairs of nodes are followed
   down together and dropped as soon as their common bits can't hold the needed
   overlap, or when all sets below them are linked already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.hashing import set_key, shingle_set
from jobtide.llm.members import split_by_ids
from jobtide.operators.components import connected_components
from jobtide.operators.ranking import checkpoint_dir

SIGNATURE_BITS, LEAF = 4_096, 64
#: Characters of text that one task compares at a time; larger blocks are split.
GROUP_CHARS = 24_000_000
#: The largest hash of an n-gram.
ALL = (1 << 63) - 1


class Node:
    """Sets ``lo`` to ``hi`` of a block: the union of their signatures and the range of their sizes."""

    def __init__(self, signatures: np.ndarray, sizes: np.ndarray, hidden: np.ndarray, lo: int, hi: int):
        self.lo, self.hi = lo, hi
        self.smallest, self.largest = int(sizes[lo:hi].min()), int(sizes[lo:hi].max())
        self.children = ()
        if hi - lo <= LEAF:
            self.bits = np.bitwise_or.reduce(signatures[lo:hi])
            self.hidden = int(hidden[lo:hi].max())
        else:
            middle = (lo + hi) // 2
            self.children = (Node(signatures, sizes, hidden, lo, middle), Node(signatures, sizes, hidden, middle, hi))
            self.bits = self.children[0].bits | self.children[1].bits
            self.hidden = max(child.hidden for child in self.children)


def similar_links(sets: list[np.ndarray], percent: int, groups: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of Jaccard similarity of ``percent`` or more do.

    Sets with equal ``groups`` are known to be connected and aren't compared.
    """
    if len(sets) < 2:
        return []
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    held = [sets[i] for i in order]
    sizes = np.array([len(s) for s in held])
    signatures = np.zeros((len(held), SIGNATURE_BITS // 64), np.uint64)
    for row, values in zip(signatures, held):
        flags = np.zeros(SIGNATURE_BITS, bool)
        flags[values % SIGNATURE_BITS] = True
        row[:] = np.packbits(flags).view(np.uint64)
    hidden = sizes - np.bitwise_count(signatures).sum(1)  # n-grams that share a bit with another of their set
    parent = list(range(len(held)))
    links = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    if groups is not None:
        first: dict[int, int] = {}
        for place, i in enumerate(order):
            parent[place] = first.setdefault(groups[i], place)

    def possible(a: Node, b: Node) -> bool:
        if 100 * a.largest < percent * b.smallest or 100 * b.largest < percent * a.smallest:
            return False
        overlap = min(int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.hidden, b.hidden), a.largest, b.largest)
        return (100 + percent) * overlap >= percent * (a.smallest + b.smallest)

    def connected(a: Node, b: Node) -> bool:
        one = root(a.lo)
        return all(root(i) == one for node in (a, b) for i in range(node.lo, node.hi))

    def compare(a: Node, b: Node) -> None:
        """Compare the sets of two leaves, first by the same bounds for each pair, then in full."""
        one, other = slice(a.lo, a.hi), slice(b.lo, b.hi)
        common = np.bitwise_count(signatures[one, None] & signatures[None, other]).sum(2, dtype=np.int64)
        overlap = np.minimum(common + np.minimum.outer(hidden[one], hidden[other]), np.minimum.outer(sizes[one], sizes[other]))
        for i, j in np.argwhere((100 + percent) * overlap >= percent * np.add.outer(sizes[one], sizes[other])).tolist():
            i, j = i + a.lo, j + b.lo
            first, second = root(i), root(j)
            if first == second:
                continue
            shared = len(np.intersect1d(held[i], held[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                parent[max(first, second)] = min(first, second)
                links.append((order[i], order[j]))

    top = Node(signatures, sizes, hidden, 0, len(held))
    waiting = [(top, top)]
    while waiting:
        a, b = waiting.pop()
        if a is b and a.children:  # both halves first, so that much is linked before they meet
            waiting += [a.children, (a.children[1], a.children[1]), (a.children[0], a.children[0])]
        elif a is b:
            compare(a, a)
        elif possible(a, b) and not connected(a, b):
            if a.children or b.children:
                larger, other = (a, b) if a.hi - a.lo >= b.hi - b.lo else (b, a)
                waiting += [(child, other) for child in larger.children]
            else:
                compare(a, b)
    return links


def _low(percent: int) -> int:
    """Hashes up to this come first in the order of n-grams; they are a little more than a set needs."""
    return int((100 - percent) * 1.35 / 100 * (1 << 63))


def _needed(size: int, percent: int) -> int:
    """How many of its first n-grams a set must show, to have one in common with every similar set."""
    return size - -(-percent * size // 100) + 1


def _rare_cells(docs: DataFrame, sets: DataFrame, words: int, percent: int, limit: int) -> DataFrame:
    """``(token, a)``: n-grams that more than one set has and that belong to the rarest of each.

    ``sets(a, low, need)`` says how many n-grams of a set have a low hash, one
    up to ``limit``, and how many it must show. The order common to all begins with the n-grams
    whose hash is low, by how many texts have them; so only these need counting.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # of equal sets, one per task is enough
        for batch in batches:
            out, rows = [], 0
            for text in batch.column("text"):
                found = shingle_set(text.as_py() or "", words)
                if not len(found) or (key := set_key(found)) in seen:
                    continue
                seen.add(key)
                chosen = found[:max(int(np.searchsorted(found, limit, "right")), _needed(len(found), percent))]
                out.append((chosen, np.full(len(chosen), key[0])))
                rows += len(chosen)
                if rows > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["token", "a"])
                    out, rows = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["token", "a"])

    same = Window.partitionBy("token")
    shared = docs.select("text").mapInArrow(emit, "token long, a long") \
        .select("*", F.min("a").over(same).alias("first"), F.max("a").over(same).alias("last"), F.count(F.lit(1)).over(same).alias("texts")) \
        .where("first != last").select("token", "a", "texts").distinct()
    of_set = Window.partitionBy("a", "counted")
    return shared.join(sets, "a").withColumn("counted", F.col("token") <= limit) \
        .select("*", F.row_number().over(of_set.orderBy("texts", "token")).alias("place"), F.count(F.lit(1)).over(of_set).alias("shared_low")) \
        .where("not counted or low - shared_low + place <= need").select("token", "a")


def _blocks(docs: DataFrame, reps: DataFrame, words: int, percent: int, limit: int) -> DataFrame:
    """``(node, component)`` of the sets in ``reps(a, rep, low, need)`` that share one of their rarest n-grams with another."""
    needs = reps.groupBy("a").agg(F.min("low").alias("low"), F.max("need").alias("need"))
    cells = _rare_cells(docs, needs, words, percent, limit).join(reps, "a").select("token", "rep").distinct().checkpoint()
    firsts = cells.groupBy("token").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first != last")
    candidates = cells.join(firsts, "token").select(F.col("rep").alias("src"), F.col("first").alias("dst")).distinct()
    return connected_components(candidates).checkpoint()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, group_chars: int = GROUP_CHARS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``, ids being longs.

    Words are runs without ASCII white space, A-Z compared as lower case.
    Texts link if the intersection of their sets of ``words``-word n-grams is
    at least ``percent`` percent of the union; a text with fewer words is one
    n-gram, and one without any (or null) links with nothing. component_id is
    the smallest id reachable through links. Rows that share an id count as
    one document; those without one have no component.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    limit = _low(percent)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py() or "", words) for text in batch.column("text")]
            keys = [set_key(values) for values in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(map(len, found)), pa.int64()),
                 pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                 pa.array([int(np.searchsorted(values, limit, "right")) for values in found], pa.int64()),
                 pa.array([_needed(len(values), percent) for values in found], pa.int64()),
                 pc.cast(pc.utf8_length(batch.column("text")), pa.int64())],
                names=["doc_id", "n_shingles", "a", "b", "low", "need", "chars"])

    sets = docs.mapInArrow(summarise, "doc_id long, n_shingles long, a long, b long, low long, need long, chars long").checkpoint()
    full = sets.where("n_shingles > 0 and doc_id is not null")
    reps = full.groupBy("a", "b").agg(F.min("doc_id").alias("rep"), F.min("low").alias("low"), F.max("need").alias("need"),
                                      F.min("n_shingles").alias("size"), F.max("chars").alias("chars")).checkpoint()
    equal = full.join(reps, ["a", "b"]).select("doc_id", "rep").distinct().checkpoint()

    blocks = _blocks(docs.where("doc_id is not null"), reps, words, percent, limit)

    def members(blocks: DataFrame) -> DataFrame:
        maybe, _ = split_by_ids(docs, "doc_id", blocks.select("node"))
        return maybe.join(blocks.select(F.col("node").alias("doc_id"), F.col("component").alias("block")), "doc_id")

    large = blocks.join(reps, blocks.node == reps.rep).groupBy(F.col("component").alias("block")) \
        .agg(F.sum("chars").alias("chars")).where(F.col("chars") > group_chars).select("block").checkpoint()
    if not large.isEmpty():
        inside = blocks.join(large, blocks.component == large.block, "left_semi").checkpoint()
        sets_inside = reps.join(inside, reps.rep == inside.node, "left_semi").withColumn("low", F.col("size"))
        finer = _blocks(members(inside).select("text"), sets_inside, words, percent, ALL)
        blocks = blocks.join(large, blocks.component == large.block, "left_anti").union(finer).checkpoint()
    links = _block_links(members(blocks), words, percent, group_chars)
    joined = connected_components(equal.select(F.col("doc_id").alias("src"), F.col("rep").alias("dst")).union(links))
    return sets.join(joined, sets.doc_id == joined.node, "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _block_links(members: DataFrame, words: int, percent: int, group_chars: int) -> DataFrame:
    """Links ``(src, dst)`` inside the blocks of ``members(doc_id, text, block)``.

    A block beyond ``group_chars`` is dealt into parts twice, in different
    ways, which connects nearly all that belongs together. What is still apart
    from the block's largest group then meets the whole block, two parts at a time.
    """
    sizes = members.groupBy("block").agg(F.ceil(F.sum(F.length("text")) / group_chars).cast("long").alias("parts")).checkpoint()

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, words) for text in rows["text"]]
        ids, groups = rows["doc_id"].tolist(), rows["linked"].tolist()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in similar_links(sets, percent, groups)], columns=["src", "dst"], dtype="int64")

    def run(dealt: DataFrame) -> DataFrame:
        return dealt.select("doc_id", "text", "linked", "block", "part").groupBy("block", "part").applyInPandas(link, "src long, dst long")

    dealt = members.join(sizes, "block").withColumn("linked", F.col("doc_id"))

    def part(seed: int, parts: str = "parts") -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(parts))

    links = run(dealt.withColumn("part", part(1))).checkpoint()
    large = dealt.where("parts > 1").drop("linked")
    if sizes.where("parts > 1").isEmpty():
        return links
    links = links.union(run(large.withColumn("linked", F.col("doc_id")).withColumn("part", part(2)))).checkpoint()
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = large.select("doc_id", "block", F.length("text").alias("chars")).join(groups, "doc_id", "left") \
        .select("doc_id", "block", "chars", F.coalesce("component", "doc_id").alias("linked")).checkpoint()
    largest = placed.groupBy("block", "linked").agg(F.count(F.lit(1)).alias("count"), F.sum("chars").alias("chars")) \
        .groupBy("block").agg(F.max_by(F.struct("linked", "chars"), F.struct("count", "linked")).alias("main"),
                              F.sum("chars").alias("chars"), F.count(F.lit(1)).alias("groups")).where("groups > 1")

    def halves(chars: Column) -> Column:
        return F.greatest(F.ceil(2 * chars / group_chars), F.lit(1)).cast("long")

    # Parts of the largest group come first. Two of these needn't meet; all other pairs of parts do.
    split = largest.select("block", F.col("main.linked").alias("main"), halves(F.col("main.chars")).alias("mains"),
                           halves(F.col("chars") - F.col("main.chars")).alias("others"))
    in_main = F.col("linked") == F.col("main")
    rest = large.drop("parts").join(placed.drop("chars"), ["doc_id", "block"]).join(split, "block") \
        .withColumn("own", F.when(in_main, part(1, "mains")).otherwise(F.col("mains") + part(1, "others")))
    last = F.col("mains") + F.col("others") - 1
    met = F.array_remove(F.sequence(F.when(in_main, F.col("mains")).otherwise(F.lit(0).cast("long")), last), F.col("own"))
    pairs = rest.withColumn("other", F.explode(met)) \
        .withColumn("part", F.least("own", "other") * (last + 1) + F.greatest("own", "other"))
    return links.union(run(pairs)).checkpoint()
