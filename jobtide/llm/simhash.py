"""Near-duplicates by SimHash fingerprints that differ in few bits, found through their bytes.

1. Each text gets a 64-bit fingerprint: a bit is set if more than half of the
   hashes of its word shingles have it.
2. Two fingerprints that differ in at most ``bits`` bits differ in at most as
   many of their 8 bytes, so a guaranteed number of bytes stand in both at the
   same positions. An inverted index lists the distinct fingerprints under
   combinations of positional bytes, chosen so that any pair with the
   guaranteed number meets in at least one list.
3. Within a list, the shared positional bytes of each pair are tallied. Pairs
   that reach the guaranteed number are verified bit by bit.

Lists hold distinct fingerprints only, so copies of a text cost nothing. A list
too long for one task is cut into parts, and every two parts meet in a task.
Only links that connect something new leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobtide.llm.words import text_bytes, word_lists
from jobtide.operators.components import connected_components
from jobtide.operators.ranking import checkpoint_dir

SEED, BYTES = 42, 8
#: Fingerprints in one part of a list.
ROOM = 16_384
#: With more distinct fingerprints than this, lists go by three bytes instead of two, which keeps them short.
MANY = 1 << 27


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words, A-Z as lower case; 0 without words.

    A text with fewer words is one shingle. Repeated shingles count each time.
    """
    ones, total, rest = np.zeros(64, np.int64), 0, []
    for found in word_lists(text.lower()):
        rest += found
        runs = len(rest) - words + 1
        if runs < 1:
            continue
        joined = b" ".join(rest)
        sizes = np.fromiter(map(len, rest), np.int64, len(rest))
        ends = np.cumsum(sizes + 1) - 1
        starts = (ends - sizes)[:runs].tolist()
        hashes = [xxh64_intdigest(joined[start:end], SEED) for start, end in zip(starts, ends[words - 1:].tolist())]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, dtype=np.int64)
        total += runs
        rest = rest[runs:]
    if not total:
        return xxh64_intdigest(b" ".join(rest), SEED) if rest else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def position_sets(width: int, guaranteed: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions, so that any ``guaranteed`` positions include one of the sets."""
    open_, chosen = set(combinations(range(BYTES), guaranteed)), []
    while open_:
        best = max(combinations(range(BYTES), width), key=lambda c: sum(set(c) <= set(places) for places in open_))
        chosen.append(best)
        open_ = {places for places in open_ if not set(best) <= set(places)}
    return chosen


def connecting_links(lists: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places within ``bits`` bits and with equal ``lists`` (sorted); they connect what all such pairs do."""
    root, links = np.arange(len(lists)), []
    left, step = np.arange(len(lists)), 0
    low = np.uint64(0x0101010101010101)
    while True:
        step += 1  # compare each fingerprint with the one so many places on, as long as the list lasts
        left = left[:np.searchsorted(left, len(lists) - step)]
        left = left[lists[left] == lists[left + step]]
        if not len(left):
            break
        one = left[root[left] != root[left + step]]
        differing = prints[one] ^ prints[one + step]
        spread = differing | (differing >> np.uint64(4))
        spread |= spread >> np.uint64(2)
        spread |= spread >> np.uint64(1)
        enough = np.bitwise_count(spread & low) <= bits  # the other positional bytes are shared
        one, differing = one[enough], differing[enough]
        one = one[np.bitwise_count(differing) <= bits]
        for i in one.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while len(one) and (root[root] != root).any():
            root = root[root]
    found = np.array(links, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _linked_prints(prints: DataFrame, bits: int, width: int, room: int) -> DataFrame:
    """``(src, dst)`` between distinct fingerprints ``prints(print)``, connecting all within ``bits`` bits."""
    def list_key(number: int, places: tuple[int, ...]):
        value = F.lit(number).cast("long")
        for place in places:
            value = F.shiftleft(value, 8).bitwiseOR(F.shiftright("print", 8 * place).bitwiseAND(F.lit(255)))
        return value

    keys = [list_key(i, places) for i, places in enumerate(position_sets(width, BYTES - bits))]
    index = prints.select("print", F.explode(F.array(*keys)).alias("list"))
    long_ = index.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / room).cast("long").alias("parts")).where("parts > 1").checkpoint()
    cells = index.withColumn("cell", F.lit(0).cast("long"))
    if not long_.isEmpty():
        own = F.pmod(F.xxhash64("print"), F.col("parts"))
        met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                          lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
        cells = index.join(long_, "list", "left").select(
            "print", "list", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(met)).alias("cell"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[False, (rows[:2, 1:] != rows[:2, :-1]).any(0)] if rows.shape[1] else np.zeros(0, bool)
            one, other = connecting_links(np.cumsum(new), rows[2].view(np.uint64), bits)
            return pa.RecordBatch.from_arrays([pa.array(rows[2][one]), pa.array(rows[2][other])], names=["src", "dst"])

        waiting = []
        for batch in batches:  # a list may go on in the next batch
            rows = np.stack([batch.column(c).to_numpy() for c in ("list", "cell", "print")])
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(0))
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole or (waiting and (waiting[-1][:2, -1] != rows[:2, -1]).any()):
                yield links(np.concatenate([*waiting, rows[:, :whole]], axis=1))
                waiting = []
            waiting.append(rows[:, whole:])
        yield links(np.ascontiguousarray(np.concatenate([held, *waiting], axis=1)))

    return cells.repartition("list", "cell").sortWithinPartitions("list", "cell", "print") \
        .select("list", "cell", "print").mapInArrow(link, "src long, dst long").distinct()


def simhash_duplicates(docs: DataFrame, words: int = 5, bits: int = 3, room: int = ROOM, many: int = MANY) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``, ids being longs.

    Texts link if their fingerprints differ in at most ``bits`` bits (up to 6);
    component_id is the smallest id reachable through links. Words are runs
    without ASCII white space. Texts without words, null ones included, have
    fingerprint zero and link like any other. Rows with equal ids are texts of
    their own; a null id is never the smallest. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, words) for text in text_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    prints = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(summarise, "doc_id long, print long").checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    links = _linked_prints(distinct, bits, 2 if distinct.count() <= many else 3, room)
    groups = distinct.join(connected_components(links), F.col("print") == F.col("node"), "left") \
        .select("print", "least", F.coalesce("component", "print").alias("group")).checkpoint()
    smallest = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(smallest, "group").select("print", "component_id"), "print") \
        .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
