"""Toxicity scores from two models of expressions, one of toxic and one of ordinary text.

An expression is a run of letters in lower case. Most are as likely in either
kind of text, and few labelled texts say little about a rare one. So each is
rated by what its counts are expected to mean: its stem (the first letters)
starts from the share of all expressions that is in toxic text, and the whole
starts from its stem. A new form of a known insult counts like its stem.

A text's score compares its log-likelihoods under both models, summed over all
its expressions as often as they occur and divided by the text's length. A
logistic curve fitted on the labelled texts turns that into 0 to 1.

Texts are read in chunks. Each chunk looks its distinct expressions up in the
distributed tables once, so a join row stands for many occurrences. Most
expressions are rated like any new form of their stem; only the others are in
the tables, which stay small beside the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobtide.llm.members import id_filter, passes, with_labels
from jobtide.llm.words import slices
from jobtide.operators.ranking import checkpoint_dir, scratch_folder

LETTERS = re.compile(r"[^\W\d_]+")
STEM = 5
#: How many expressions are expected to differ between toxic and ordinary text.
DIFFERENT = 0.0001
#: Ratings this close to that of the stem, or to none, count as equal. A score's sum changes by less than half a STEP.
SAME = 0.001
#: Labelled texts that the logistic curve is fitted on, at most.
FITTED = 20_000
#: Added to a text's length, so that one expression in a very short text isn't everything.
SHORT = 20
#: Expressions that a task counts before it passes them on.
HELD = 1 << 19
#: Keys in a row of a chunk.
KEYS = 10_000
STEP, MOST = 0.25, 200.0


def expressions(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the stem and the whole of each distinct expression, and how often it occurs."""
    found: Counter[str] = Counter()
    for part in slices(text or ""):
        found.update(LETTERS.findall(part.lower()))
    stems = np.fromiter((xxh64_intdigest(word[:STEM]) for word in found), np.uint64, len(found))
    words = np.fromiter((xxh64_intdigest(word) for word in found), np.uint64, len(found))
    times = np.fromiter(found.values(), np.int64, len(found))
    return (stems >> np.uint64(1)).astype(np.int64), (words >> np.uint64(1)).astype(np.int64), times


def count_expressions(texts: DataFrame) -> DataFrame:
    """``(stem, word, ordinary, toxic)``: in how many of ``texts(label, text)`` with label 0 and 1 each expression is.

    ``ordinary_of_stem`` and ``toxic_of_stem`` add these up over the stem's expressions.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {0: [], 1: []}

        def added(label: int) -> pa.RecordBatch:
            stems, words = (np.concatenate([pair[i] for pair in held[label]]) for i in (0, 1))
            held[label] = []
            words, first, n = np.unique(words, return_index=True, return_counts=True)
            none = np.zeros(len(n), np.int64)
            columns = [stems[first], words, none if label else n, n if label else none]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["stem", "word", "ordinary", "toxic"])

        sizes = [0, 0]
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                held[label].append(expressions(text.as_py()))
                sizes[label] += len(held[label][-1][0])
                if sizes[label] > HELD:
                    yield added(label)
                    sizes[label] = 0
        yield from (added(label) for label in (0, 1) if held[label])

    return texts.select("label", "text").mapInArrow(count, "stem long, word long, ordinary long, toxic long") \
        .repartition("stem").groupBy("stem", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")) \
        .select("*", *[F.sum(kind).over(Window.partitionBy("stem")).alias(f"{kind}_of_stem") for kind in ("ordinary", "toxic")])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for 1 and more."""
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)


def _share(toxic: np.ndarray, ordinary: np.ndarray, usual: np.ndarray | float) -> np.ndarray:
    """The expected share of toxic texts among all with an expression that was seen in so many of each.

    Either the share is the ``usual`` one, or, for DIFFERENT of all expressions, any share is as likely.
    """
    other = _log_gamma(toxic + 1) + _log_gamma(ordinary + 1) - _log_gamma(toxic + ordinary + 2) + math.log(DIFFERENT)
    same = toxic * np.log(usual) + ordinary * np.log1p(-usual) + math.log(1 - DIFFERENT)
    differs = 1 / (1 + np.exp(np.minimum(same - other, 500)))
    return (1 - differs) * usual + differs * (toxic + 1) / (toxic + ordinary + 2)


def rated_expressions(counts: DataFrame, usual: float) -> DataFrame:
    """``(key, lean, lean_toxic, lean_ordinary)`` of expressions that aren't rated like their stem, and of stems that lean at all.

    A rating is the log-likelihood in toxic text less that in ordinary text, whose shares are ``usual``.
    The second and third are for labelled texts of that class, which don't
    count themselves. The key of a stem is its hash with all bits turned.
    """
    columns = ["toxic", "ordinary", "toxic_of_stem", "ordinary_of_stem"]

    def odds(share: np.ndarray) -> np.ndarray:
        return np.log(share / (1 - share)) - math.log(usual / (1 - usual))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, ordinary, *of_stem = (batch.column(c).to_numpy().astype(np.float64) for c in columns)
            new, ratings = odds(_share(*of_stem, usual)), []
            for less in ((0, 0), (1, 0), (0, 1)):
                stem = _share(*[np.maximum(n - m, 0) for n, m in zip(of_stem, less)], usual)
                ratings.append(odds(_share(np.maximum(toxic - less[0], 0), np.maximum(ordinary - less[1], 0), stem)))
            word = toxic + ordinary > 0
            ratings = np.where(word, ratings, new)
            kept = (np.abs(ratings - np.where(word, new, 0)) > SAME).any(0)
            yield pa.RecordBatch.from_arrays([batch.column("key").filter(pa.array(kept)), *[pa.array(r[kept], pa.float32()) for r in ratings]],
                                             names=["key", "lean", "lean_toxic", "lean_ordinary"])

    stems = counts.groupBy("stem").agg(F.first("toxic_of_stem"), F.first("ordinary_of_stem")).toDF("stem", "toxic_of_stem", "ordinary_of_stem")
    none = F.lit(0).cast("long")
    rows = counts.select(F.col("word").alias("key"), *columns) \
        .union(stems.select(F.bitwise_not("stem"), none, none, "toxic_of_stem", "ordinary_of_stem"))
    return rows.mapInArrow(rate, "key long, lean float, lean_toxic float, lean_ordinary float")


def _chunks(docs: DataFrame, rated: Broadcast) -> DataFrame:
    """Rows of three sorts for each chunk of ``docs(doc_id, text)``.

    The chunk's distinct expressions and then stems have places in order. Rows with ``keys`` hold those that
    may be ``rated`` (a filter for keys), as pairs of place and key. One row without keys and with size -1 holds the place of each expression's stem. The others are texts of
    ``size`` expressions: their places in order, as compressed differences.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        ids, held, size = [], [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            stems, words, times = (np.concatenate(part) for part in zip(*held))
            words, first, places = np.unique(words, return_index=True, return_inverse=True)
            stems, stem_of = np.unique(stems[first], return_inverse=True)
            ends = np.cumsum([len(part[0]) for part in held])[:-1]
            sizes, packed = [], []
            for place, n in zip(np.split(places, ends), np.split(times, ends)):
                steps = np.diff(np.sort(np.repeat(place, n)), prepend=0).astype(np.int32)
                sizes.append(len(steps))
                packed.append(pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) if len(steps) else b"")
            yield batch_of(pa.concat_arrays(ids), sizes, packed, None)
            keys = np.concatenate([words, ~stems])
            asked = np.flatnonzero(passes(rated.value, keys))
            pairs = np.c_[asked, keys[asked]]
            parts = [pairs[at:at + KEYS].ravel() for at in range(0, len(pairs), KEYS)]
            yield batch_of(None, [-1, *[0] * len(parts)], [(stem_of + len(words)).astype(np.int32).tobytes(), *[None] * len(parts)],
                           [None, *parts])

        def batch_of(doc_ids: pa.Array | None, sizes: list, places: list, keys: list | None) -> pa.RecordBatch:
            n = len(sizes)
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk] * n, pa.int64()), pa.nulls(n, id_type) if doc_ids is None else doc_ids, pa.array(sizes, pa.int64()),
                 pa.array(places, pa.binary()), pa.array(keys or [None] * n, pa.list_(pa.int64()))],
                names=["chunk", "doc_id", "size", "places", "keys"])

        for batch in batches:
            id_type, start = batch.column("doc_id").type, 0
            for at, text in enumerate(batch.column("text"), 1):
                held.append(expressions(text.as_py()))
                size += len(held[-1][0])
                if size > HELD:
                    ids.append(batch.column("doc_id").slice(start, at - start))
                    yield from rows()
                    ids, held, size, start = [], [], 0, at
                    chunk += 1
            if start < len(batch):
                ids.append(batch.column("doc_id").slice(start))
        if held:
            yield from rows()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"chunk long, doc_id {kind}, size long, places binary, keys array<long>")


def _compare(docs: DataFrame, rated: DataFrame, known: Broadcast, rating: str = "lean") -> DataFrame:
    """``(doc_id, lean)`` of every text: the sum over its expressions by its length. ``known`` is a filter for the keys of ``rated``."""
    chunks = _chunks(docs, known).checkpoint()
    pairs = F.transform(F.sequence(F.lit(1), F.size("keys"), F.lit(2)),
                        lambda i: F.struct(F.element_at("keys", i).alias("place"), F.element_at("keys", i + 1).alias("key")))
    wanted = chunks.where("keys is not null").select(F.col("chunk").alias("of"), F.explode(pairs).alias("pair")).select("of", "pair.*")
    values = wanted.join(rated.select("key", F.col(rating).alias("lean")), "key").select("of", F.col("place").cast("int").alias("place"), "lean")

    def add_up(texts: pa.Table, values: pa.Table) -> pa.Table:
        sizes = texts["size"].to_numpy()
        stem_of = np.frombuffer(texts["places"][int(np.flatnonzero(sizes < 0)[0])].as_py(), np.int32)
        table = np.zeros(len(stem_of) + int(stem_of.max(initial=-1)) + 1)
        known = np.zeros(len(table), bool)
        place = values["place"].to_numpy()
        known[place] = True
        table[place] = values["lean"].to_numpy()
        new = np.flatnonzero(~known[:len(stem_of)])
        table[new] = table[stem_of[new]]
        texts = texts.filter(pa.array(sizes >= 0))
        sums = np.zeros(len(texts))
        for row, (size, packed) in enumerate(zip(texts["size"].to_pylist(), texts["places"])):
            if size:
                steps = np.frombuffer(pa.decompress(packed.as_py(), 4 * size, "zstd", asbytes=True), np.uint8)
                places = np.cumsum(np.ascontiguousarray(steps.reshape(4, -1).T).view(np.int32)[:, 0])
                sums[row] = 100 * table[places].sum() / (size + SHORT)
        return pa.table([texts["doc_id"], pa.array(sums)], names=["doc_id", "lean"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return chunks.where("keys is null").drop("keys").groupBy("chunk").cogroup(values.groupBy("of")) \
        .applyInArrow(add_up, f"doc_id {kind}, lean double")


def _fit_logistic(table: list) -> tuple[float, float]:
    """Slope and offset of a logistic curve over ``(bin, toxic, n)`` rows, by Newton steps with a weak prior."""
    x, y, n = (np.array([float(row[i]) for row in table]) for i in range(3))
    x = x * STEP
    design, weights = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.01 * weights
        curvature = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights += step / max(1.0, np.abs(step).max() / 5)
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` names the texts to learn from; repeated labels
    of one document count once, as toxic if any says so, and null ones not at
    all. Null texts score like empty ones. Without toxic or without ordinary
    examples every score is 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id") \
        .agg((F.max("toxic") > 0).cast("int").alias("label"))
    counts = count_expressions(with_labels(docs, labels)).checkpoint()
    totals = {kind: counts.agg(F.sum(kind)).first()[0] for kind in ("toxic", "ordinary")}
    if not totals["toxic"] or not totals["ordinary"]:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    folder = scratch_folder(spark, "rated")
    rated_expressions(counts, totals["toxic"] / (totals["toxic"] + totals["ordinary"])).write.parquet(folder)
    rated = spark.read.parquet(folder)  # of known size, so that the planner broadcasts it only while it is small
    known = id_filter(rated.select("key"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED)
    labelled = docs.join(F.broadcast(sample), "doc_id")  # FITTED rows at most
    step = F.round(F.greatest(F.least("lean", F.lit(MOST)), F.lit(-MOST)) / STEP).cast("int")
    bins = []
    for label, own in enumerate(("lean_ordinary", "lean_toxic")):
        found = _compare(labelled.where(F.col("label") == label), rated, known, own).groupBy(step.alias("bin")).count().collect()
        bins += [(row["bin"], label, row["count"]) for row in found]  # at most 1,601 rows
    slope, offset = _fit_logistic(bins)
    scored = _compare(docs, rated, known).checkpoint()
    score = 1 / (1 + F.exp(-(F.col("lean") * slope + offset)))
    return scored.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
