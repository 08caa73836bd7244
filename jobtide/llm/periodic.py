"""Periodic runs of words: stretches that repeat their first words again and again.

A run with period q and at least two periods holds, if q is large enough, a
whole block of L words in its first period, wherever the grid of blocks lies;
q words on, the same block occurs again. So for each L, a power of two, every
block is looked up in the words that follow it, for the periods of that scale.

A lookup gives words numbers and adds up the squared differences between the
block and each following window, which is zero where they agree. The sums come
from products of number-theoretic transforms, in whole numbers modulo a prime,
for many blocks at once; a block with a word that doesn't come again soon
needs none of this. Distances found this way only seed runs: the words
themselves then tell where a run starts and ends. Periods shorter than any
block are read off by comparing each word with the one that far on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.hashing import mix
from jobtide.llm.words import text_bytes, word_lists

SHORTEST = 12
#: Words of the smallest and the largest block.
SMALLEST, LARGEST = 8, 1 << 14
#: Transforms are modulo this prime, whose multiplicative group 3 generates.
PRIME = (1 << 16) + 1
#: Numbers that are transformed at a time, and bytes of text that are searched together.
HELD, GROUP = 1 << 17, 1 << 20


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(3, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = [1]
    for _ in range(size // 2 - 1):
        powers.append(powers[-1] * root % PRIME)
    return np.array(powers, np.int64)[:, None]


def _less(x: np.ndarray) -> np.ndarray:
    """The same numbers modulo PRIME, small enough to go on with: 2**16 is -1."""
    high = x >> 16
    x &= 0xFFFF
    x -= high
    return x


def _transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The transform of every column, in bit-reversed order; the inverse takes that order and leaves out the division by the size."""
    sizes = [1 << i for i in range(1, len(x).bit_length())]
    for size in sizes if inverse else sizes[::-1]:
        x = x.reshape(-1, 2, size // 2, x.shape[-1])
        out = np.empty_like(x)
        if inverse:
            turned = _less(x[:, 1] * _roots(size, True))
            np.add(x[:, 0], turned, out=out[:, 0])
            np.subtract(x[:, 0], turned, out=out[:, 1])
        else:
            np.add(x[:, 0], x[:, 1], out=out[:, 0])
            out[:, 1] = _less((x[:, 0] - x[:, 1]) * _roots(size, False))
        x = out.reshape(-1, x.shape[-1])
    return x


def find_blocks(values: np.ndarray, starts: np.ndarray, length: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``starts`` and distances from ``first`` to ``last`` at which the ``length`` values from there recur.

    A few pairs may differ after all, as sums are compared modulo PRIME.
    ``values`` are below PRIME and go on for ``last`` + 4 * ``length`` after each start.
    """
    size = 4 * length
    squares = np.r_[0, np.cumsum(values * values)]
    found = []
    for lo in range(0, len(starts), max(1, HELD // size)):
        at = starts[lo:lo + max(1, HELD // size)]
        blocks = np.zeros((size, len(at)), np.int64)
        blocks[:length] = values[at + np.arange(length - 1, -1, -1)[:, None]]
        blocks = _less(_transform(blocks))
        own = squares[at + length] - squares[at]
        for distance in range(first, last + 1, size - length + 1):
            windows = _transform(values[at + distance + np.arange(size)[:, None]])
            products = _transform(_less(_less(windows) * blocks), inverse=True)[length - 1:][:last + 1 - distance]
            target = at + distance + np.arange(len(products))[:, None]
            # All sums are taken times the size, which the inverse transform has left in.
            differences = _less(own + squares[target + length] - squares[target]) * size - 2 * _less(products)
            offset, block = np.nonzero(differences % PRIME == 0)
            found.append((lo + block, distance + offset))
    places, distances = zip(*found) if found else ((np.zeros(0, np.int64),), (np.zeros(0, np.int64),))
    return np.concatenate(places), np.concatenate(distances)


def _stretches(words: np.ndarray, lo: int, hi: int, period: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs whose words from ``lo`` to ``hi`` equal those a period on."""
    lo, hi = max(lo, 0), min(hi, len(words) - period)
    if hi <= lo:
        return []
    same = np.zeros(hi - lo + 2, np.int8)
    same[1:-1] = words[lo:hi] == words[lo + period:hi + period]
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= max(period, SHORTEST - period)]
    return [(lo + start, lo + end + period, period) for start, end in edges.tolist()]


def periodic_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows ``(start, end, period)`` of all runs in several texts, whose words are numbered and lie one after another.

    ``starts`` says where each text begins, and last where another would. A
    number that occurs only once stands after each text, so that no run goes beyond it.
    """
    runs = [run for period in range(1, 2 * SMALLEST - 1) for run in _stretches(words, 0, len(words), period)]
    longest = int(np.diff(starts).max(initial=0)) - 1
    values = np.zeros(len(words) + 8 * longest + 8, np.int64)
    values[:len(words)] = (mix(words.astype(np.uint64)) % np.uint64(PRIME)).astype(np.int64)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    until_next = np.full(len(words), len(words))
    until_next[order[again]] = order[again + 1] - order[again]
    block = SMALLEST
    while 4 * block - 2 <= longest:
        at = np.arange(0, len(words), block)
        text = np.searchsorted(starts, at, "right") - 1
        room = (starts[text + 1] - starts[text] > 4 * block - 2) & (starts[text + 1] - 1 - at >= 3 * block - 1)
        once = np.r_[0, np.cumsum(until_next > 4 * block - 2)]  # words that don't come again soon enough
        at = at[room]
        at = at[once[at + block] == once[at]]
        place, distance = find_blocks(values, at, min(block, LARGEST), 2 * block - 1, 4 * block - 2)
        place = at[place]
        # Inside a known run of short period, a block recurs at every multiple of it, which is nothing new.
        end, period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
        for run in sorted((run for run in runs if run[2] <= block and run[1] - run[0] >= 3 * block), key=lambda run: run[1] - run[0]):
            end[run[0]:run[1]], period[run[0]:run[1]] = run[1], run[2]
        new = (end[place] < place + distance + block) | (distance % period[place] != 0)
        order = np.lexsort((place[new], distance[new]))
        place, distance = place[new][order], distance[new][order]
        # Neighbouring blocks that recur at one distance belong together. The run goes on by less than a block on either side.
        first = np.flatnonzero(np.r_[True, (np.diff(distance) != 0) | (np.diff(place) != block)]) if len(place) else place
        last = np.r_[first[1:], len(place)] - 1
        for lo, hi, q in zip(place[first].tolist(), place[last].tolist(), distance[first].tolist()) if len(place) else ():
            if hi + block - lo + 2 * (block - 1) >= q:
                runs += _stretches(words, lo - block, hi + 2 * block, q)
        block *= 2
    found = np.array(sorted(set(runs)), np.int64).reshape(-1, 3)
    # A run also repeats after two or more of its periods: the shortest one comes first.
    return found[np.r_[True, (found[1:, :2] != found[:-1, :2]).any(1)]] if len(found) else found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats: its first period stays."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row of ``docs(doc_id, text)``.

    ``runs`` holds ``(start, length, period)`` in words, by start and period:
    every stretch of 12 or more words that consists of at least two equal
    periods, the last one perhaps cut short, and can't be extended. ``period`` is the smallest.
    ``collapsed`` is the text with single spaces and without what runs repeat. Words are runs
    without ASCII white space and compare exactly. Null texts count as empty; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, size = 0, [], 0
            for at, text in enumerate(text_bytes(batch.column("text")), 1):
                held.append([word for part in word_lists(text) for word in part])
                size += len(text)
                if size > GROUP or at == len(batch):
                    yield result(batch.column("doc_id").slice(first, at - first), held)
                    first, held, size = at, [], 0

    def result(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        known = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
        starts = np.cumsum([0, *[len(words) + 1 for words in texts]])
        numbers = np.empty(starts[-1], np.int64)
        for start, words in zip(starts.tolist(), texts):
            numbers[start:start + len(words)] = list(map(known.__getitem__, words))
        numbers[starts[1:] - 1] = np.arange(len(texts)) + len(known)
        runs = periodic_runs(numbers, starts)
        bounds = np.searchsorted(runs[:, 0], starts)
        collapsed = [_collapsed(words, runs[lo:hi] - [start, start, 0])
                     for words, start, lo, hi in zip(texts, starts.tolist(), bounds.tolist(), bounds[1:].tolist())]
        own = starts[np.searchsorted(starts, runs[:, 0], "right") - 1] if len(runs) else runs[:, 0]
        spans = pa.StructArray.from_arrays([pa.array(runs[:, 0] - own), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                           names=["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(words) for words in texts], pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
             pa.array(collapsed, pa.binary()).view(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
