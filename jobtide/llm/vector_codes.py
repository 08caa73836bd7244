"""Compression of vectors to a few bytes each, by codebooks for their parts.

Vectors become whole numbers and are cut into equal parts. The parts at one
position share a codebook of a few entries; a code names the nearest entry for
each part. Codebooks are improved in rounds: every part goes to its nearest
entry, and each entry moves to the mean of its parts.

Equal parts are counted once, with how often they occur, and sorted. Sorted
parts form a trie: those below one node agree in their first numbers, so the
distances of these numbers to all entries are added up once per node instead
of once per part. Leaves take the nearest entry and add to its weighted sums.
Tasks walk their stretch of the trie depth first, a run of leaves at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.ranking import checkpoint_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Leaves of a trie that are walked at a time.
LEAVES = 8_192
#: Components must be smaller than this, so that squared distances fit 64 bits.
LIMIT = float(1 << 16)


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted ``parts``: the entry of ``codebook`` at the least squared distance, the first if tied, and that distance."""
    nearest, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for lo in range(0, len(parts), LEAVES):
        leaves = parts[lo:lo + LEAVES]
        node, new = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), bool)
        new[0] = True
        distances = np.zeros((1, len(codebook)), np.int64)
        for place in range(parts.shape[1]):
            new[1:] |= leaves[1:, place] != leaves[:-1, place]
            first = np.flatnonzero(new)  # the first leaf below each node of this depth
            distances = distances[node[first]] + (leaves[first, place, None] - codebook[:, place]) ** 2
            node = np.cumsum(new) - 1
        best = distances.argmin(1)
        nearest[lo:lo + LEAVES] = best[node]
        errors[lo:lo + LEAVES] = distances[np.arange(len(best)), best][node]
    return nearest, errors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _usable(vector: Column, parts: int) -> Column:
    """Whether a vector has only finite components, all below LIMIT, and can be cut into ``parts``."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT, F.lit(False)))
    return vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & fits


def _improved(counted: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; entries without any stay.

    ``counted(position, part, n)`` is sorted within its partitions.
    """
    positions, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions, entries, width + 1), np.int64)
        for batch in batches:
            of, parts, times = batch.column("position").to_numpy(), _matrix(batch.column("part"), width), batch.column("n").to_numpy()
            for position in np.unique(of):
                own = parts[of == position]
                weights = times[of == position]
                nearest, _ = nearest_entries(own, codebooks[position])
                np.add.at(sums[position], nearest, np.c_[own * weights[:, None], weights])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "total"])

    rows = counted.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(positions * entries * (width + 1), np.int64)  # a row per number of the codebooks
    sums[rows["place"].to_numpy()] = rows["total"].to_numpy()
    sums = sums.reshape(positions, entries, width + 1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)


def learn_codebooks(numbers: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray | None:
    """Codebooks (position, entry, component) for ``numbers(vec_id, vector)``, started from the smallest ids; None without rows."""
    first = numbers.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    if not first:
        return None
    codebooks = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = codebooks.shape[2]
    cut = F.array(*[F.struct(F.lit(i).alias("position"), F.slice("vector", i * width + 1, width).alias("part")) for i in range(parts)])
    counted = numbers.select(F.explode(cut).alias("cut")).select("cut.*").groupBy("position", "part").agg(F.count(F.lit(1)).alias("n")) \
        .repartitionByRange("position", "part").sortWithinPartitions("position", "part").checkpoint()
    for _ in range(rounds):
        codebooks = _improved(counted, codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray | None]:
    """``(vec_id, label, code, error)`` of ``vectors(vec_id, embedding, label)``, and the codebooks.

    Components become ``floor(scale * x)``. ``code`` has two hex digits per
    part, the index of its entry; ``error`` is the squared distance to what the code stands for. Vectors
    take no part if they are null or empty, hold a null, non-finite or huge component (65,536 or
    more), can't be cut into equal ``parts`` or differ in length from the vector with the
    smallest id. Fewer vectors than ``entries`` make shorter codebooks. Repeated rows count each time.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.where(_usable(F.col("embedding"), parts)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    size = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").select(F.size("vector")).first()
    rows = rows.where(F.size("vector") == (size[0] if size else 0))
    codebooks = learn_codebooks(rows.select("vec_id", "vector"), parts, entries, rounds)
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch.column("vector"), size[0]).reshape(len(batch), parts, -1)
            codes, errors = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            for position in range(parts):
                leaves, of = np.unique(numbers[:, position], axis=0, return_inverse=True)
                nearest, error = nearest_entries(leaves, codebooks[position])
                codes[:, position], errors = nearest[of.ravel()], errors + error[of.ravel()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes]),
                                              pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return rows.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), codebooks
