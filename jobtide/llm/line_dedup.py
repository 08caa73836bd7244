"""Removal of lines that repeat earlier lines, exactly or nearly, by an exact set-similarity join.

A line is its set of five-word runs (tokens), put in order of rarity. If two
sets are similar enough, the first few tokens of each in that order (its
prefix) include a common one. So only lines that meet in a prefix token are
compared, and of these only pairs whose lengths and whose places of that token
leave room for the needed overlap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.hashing import mix, shingles, word_hashes
from jobtide.llm.members import holds_id, id_filter, passes, split_by_ids
from jobtide.operators.ranking import checkpoint_dir

WORDS = 5
#: Counters of token frequency, however large the corpus. Tokens that share one only look more frequent than they are.
COUNTERS = 1 << 18
#: Blocks that tasks add the counters up in.
BLOCKS = 64
#: Lines with one token in common that a task holds; more of them are split into parts.
GROUP = 4_000
GROUP_CHARS = 1_000_000


def _groups(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, list[str]]]:
    """Texts of a batch with the place of the first, in groups of about a million characters."""
    first, group, chars = 0, [], 0
    for text in batch.column(column):
        group.append(text.as_py())
        chars += len(group[-1])
        if chars > GROUP_CHARS:
            yield first, group
            first, group, chars = first + len(group), [], 0
    if group:
        yield first, group


def line_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of every word, counting lines through all texts."""
    joined = "\n".join(texts)
    hashes, starts = word_hashes(joined)
    if not len(hashes):
        return np.zeros(0, np.int64), hashes
    data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
    return np.cumsum(data == ord("\n"))[starts], hashes


def line_tokens(line: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line number and token of every five-word run inside a line, from :func:`line_words`.

    A shorter line is one token; a line without words has none.
    """
    if not len(hashes):
        return line, np.zeros(0, np.int64)
    full = shingles(hashes, WORDS)
    inside = line[:len(full)] == line[len(line) - len(full):]
    lines, tokens = [line[:len(full)][inside]], [full[inside]]
    first = _starts(line)
    words = np.diff(np.r_[first, len(line)])
    for size in range(1, WORDS):
        short = first[words == size]
        lines.append(line[short])
        tokens.append(shingles(hashes[short[:, None] + np.arange(size)].ravel(), size)[::size])
    return np.concatenate(lines), np.concatenate(tokens)


def _starts(lines: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, lines[1:] != lines[:-1]]) if len(lines) else np.zeros(0, np.int64)


def ordered_sets(line: np.ndarray, hashes: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line's tokens begin, for lines that have words, and the tokens: distinct, the rarest first."""
    lines, tokens = line_tokens(line, hashes)
    classes = rarity[tokens % COUNTERS]
    if len(lines) and lines.max() >> 22:  # a text of millions of lines
        order = np.lexsort((tokens, classes, lines))
    else:  # one number to sort by: line, rarity class, hash
        order = np.argsort((lines.astype(np.uint64) << np.uint64(42)) | (classes.astype(np.uint64) << np.uint64(36))
                           | (tokens >> 27).astype(np.uint64))
    lines, tokens = lines[order], tokens[order]
    if len(lines):
        new = np.r_[True, (lines[1:] != lines[:-1]) | (tokens[1:] != tokens[:-1])]
        lines, tokens = lines[new], tokens[new]
    return _starts(lines), tokens


def token_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct tokens of each of ``texts``, which are single lines with words."""
    lines, tokens = line_tokens(*line_words(texts))
    order = np.lexsort((tokens, lines))
    lines, tokens = lines[order], tokens[order]
    new = np.r_[True, (lines[1:] != lines[:-1]) | (tokens[1:] != tokens[:-1])]
    lines, tokens = lines[new], tokens[new]
    return np.split(tokens, _starts(lines)[1:])


def line_keys(line: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines that have words and two hashes of each one's sequence of words."""
    first = _starts(line)
    place = np.arange(len(line)) - np.repeat(first, np.diff(np.r_[first, len(line)]))
    wide = mix(hashes + mix(place.astype(np.uint64) + np.uint64(1)))
    return (line[first], np.add.reduceat(wide, first).view(np.int64),
            np.add.reduceat(wide * (wide >> np.uint64(32)), first).view(np.int64))


def _counter_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array([b.tobytes() for b in blocks.values()], pa.binary())],
                                      names=["block", "counts"])


def _token_rarity(docs: DataFrame) -> np.ndarray:
    """The class of each counter, 0 to 63: how often its tokens occur in the whole corpus, in powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in _groups(batch):
                totals += np.bincount(line_tokens(*line_words(texts))[1] % COUNTERS, minlength=COUNTERS)
        if totals.any():
            yield _counter_blocks({i: block for i, block in enumerate(totals.reshape(BLOCKS, -1))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
        yield _counter_blocks(totals)

    kind, out = "block int, counts binary", np.zeros((BLOCKS, COUNTERS // BLOCKS), np.int64)
    for block in docs.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect():  # 2 MB in all
        out[block["block"]] = np.frombuffer(block["counts"], np.int64)
    out = out.ravel()
    return np.ceil(np.log2(out + 1)).astype(np.uint8)


def _describe_lines(docs: DataFrame, rarity: Broadcast, percent: int) -> DataFrame:
    """``(row, doc_id, line, a, b, prefix)`` of every line with words; a and b identify its words.

    The prefix is empty where the task has met the same words before.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for first, texts in _groups(batch):
                words = line_words(texts)
                if not len(words[0]):
                    continue
                lines, a, b = line_keys(*words)
                starts, tokens = ordered_sets(*words, rarity.value)
                repeated = np.zeros(len(a), bool)
                for i, key in enumerate(zip(a.tolist(), b.tolist())):
                    repeated[i] = key in seen
                    seen.add(key)
                sizes = np.diff(np.r_[starts, len(tokens)])
                need = np.where(repeated, 0, sizes + (-percent * sizes) // 100 + 1)
                kept = np.arange(len(tokens)) - np.repeat(starts, sizes) < np.repeat(need, sizes)
                prefix = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(need)].astype(np.int32)), pa.array(tokens[kept]))
                before = np.cumsum([0, *[text.count("\n") + 1 for text in texts]])
                text = np.searchsorted(before, lines, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(first + text)), batch.column("doc_id").take(pa.array(first + text)),
                     pa.array((lines - before[text]).astype(np.int32)), pa.array(a), pa.array(b), prefix],
                    names=["row", "doc_id", "line", "a", "b", "prefix"])

    return docs.mapInArrow(describe, "row long, doc_id long, line int, a long, b long, prefix array<long>")


def _line_texts(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """``(a, b, line_text)`` of the distinct lines whose ``a`` passes the filter ``wanted``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for _, texts in _groups(batch):
                words = line_words(texts)
                if not len(words[0]):
                    continue
                lines, a, b = line_keys(*words)
                split, found = "\n".join(texts).split("\n"), []
                for i in np.flatnonzero(passes(wanted.value, a)).tolist():
                    if (key := (int(a[i]), int(b[i]))) not in seen:
                        seen.add(key)
                        found.append((*key, split[lines[i]]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
                    names=["a", "b", "line_text"])

    return docs.select("text").mapInArrow(find, "a long, b long, line_text string") \
        .repartition("a").dropDuplicates(["a", "b"])


class Part:
    """Lines that share a token, in document order, to find earlier matches of a line among them.

    ``places`` is where that token stands in each line's order of rarity.
    """

    def __init__(self, sets: list[np.ndarray], places: list[int], percent: int):
        self.joined, self.sizes, self.places = np.concatenate(sets), np.array([len(s) for s in sets]), np.array(places)
        self.starts, self.percent = np.r_[0, np.cumsum(self.sizes)], percent

    def matches(self, own: np.ndarray, place: int, before: int) -> bool:
        """Whether the tokens ``own`` are similar to any of the first ``before`` lines."""
        size, percent = len(own), self.percent
        for lo, hi in ((0, min(4, before)), (min(4, before), before)):  # copies of a common line match one of the first
            if lo == hi:
                break
            other, places = self.sizes[lo:hi], self.places[lo:hi]
            most = np.minimum(place, places) + np.minimum(size - place, other - places)
            near = (100 + percent) * np.minimum(most, np.minimum(size, other)) >= percent * (size + other)
            if not near.any():
                continue
            values = self.joined[self.starts[lo]:self.starts[hi]]
            at = np.minimum(np.searchsorted(own, values), size - 1)
            common = np.add.reduceat((own[at] == values).astype(np.int64), self.starts[lo:hi] - self.starts[lo])
            if (near & (100 * common >= percent * (size + other - common))).any():
                return True
        return False


def _compare(cells: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` of lines that match an earlier one with the same ``token`` and ``part``.

    Lines at ``home`` in a part are held; with no visitors, they are compared
    with each other. Visitors pass by in batches and are compared with those at home.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, home, part = None, [], None  # home: order, a, b, place, tokens

        def among_home() -> list[tuple[int, int]]:
            if part or len(home) < 2:  # visitors came: these lines have been compared before
                return []
            held = Part([h[4] for h in home], [h[3] for h in home], percent)
            return [h[1:3] for i, h in enumerate(home) if i and held.matches(h[4], h[3], i)]

        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("token", "part", "home", "first", "a", "b", "place")]
            sets = [tokens for _, texts in _groups(batch, "line_text") for tokens in token_sets(texts)]
            for token, number, at_home, first, a, b, place, tokens in zip(*columns, sets):
                if (token, number) != key:
                    found += among_home()
                    key, home, part = (token, number), [], None
                order = (first["doc_id"] is not None, *(value or 0 for value in first.values()))
                if at_home:
                    home.append((order, a, b, place, tokens))
                elif home:
                    part = part or Part([h[4] for h in home], [h[3] for h in home], percent)
                    if part.matches(tokens, place, bisect_left(home, (order,))):
                        found.append((a, b))
            yield _pairs(found)
        yield _pairs(among_home())

    return cells.repartition("token", "part").sortWithinPartitions("token", "part", F.desc("home"), "first") \
        .select("token", "part", "home", "first", "a", "b", "place", F.col("line_text")).mapInArrow(run, "a long, b long").distinct()


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def repeated_lines(docs: DataFrame, percent: int = 80, group: int = GROUP) -> DataFrame:
    """``(row, line)`` of every line of ``docs(row, doc_id, text)`` that is similar to an earlier one.

    Lines come in order of doc_id, row and place. ``row`` tells rows apart.
    """
    rarity = docs.sparkSession.sparkContext.broadcast(_token_rarity(docs))  # 1 MB
    lines = _describe_lines(docs, rarity, percent).checkpoint()
    firsts = lines.groupBy("a", "b").agg(
        F.min(F.struct("doc_id", "row", "line")).alias("first"), F.count(F.lit(1)).alias("lines")).checkpoint()

    same = Window.partitionBy("token")
    tokens = lines.select("a", F.posexplode("prefix").alias("place", "token"))
    shared = tokens.select("*", F.min("a").over(same).alias("least"), F.max("a").over(same).alias("most")) \
        .where("least != most").groupBy("token", "a").agg(F.min("place").alias("place")).checkpoint()
    # Tokens that the very same lines share say the same: one of them is enough.
    members = shared.groupBy("token").agg(F.count(F.lit(1)).alias("size"), F.bit_xor("a").alias("x"), F.bit_xor(F.xxhash64("a")).alias("y"))
    chosen = members.groupBy("size", "x", "y").agg(F.min("token").alias("token")) \
        .select("token", F.ceil(F.col("size") / group).cast("long").alias("parts")).checkpoint()
    large = chosen.where("parts > 1")

    def cells(of: DataFrame) -> DataFrame:
        """The lines that share the tokens ``of``, each with its text and the part of its token's lines that it belongs to."""
        members = shared.join(of, "token")
        wanted = id_filter(members.select("a"))
        first = firsts.where(holds_id(wanted)("a")).select("a", F.col("b").alias("other"), "first")
        # Compared by XOR, b is no key of the join, so that the texts stay where ``a`` has put them.
        texts = _line_texts(docs, wanted).join(first, "a").where(F.col("b").bitwiseXOR(F.col("other")) == 0)
        return texts.drop("other").join(members, "a") \
            .withColumn("part", F.pmod(F.xxhash64("a"), F.col("parts"))).withColumn("home", F.lit(True))

    near = _compare(cells(chosen), percent).checkpoint()
    if not large.isEmpty():  # what found no match in its own part also visits the other parts
        known = cells(large).join(near.withColumn("matched", F.lit(True)), ["a", "b"], "left")
        others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda part: part != F.col("part"))
        stops = F.when(F.col("matched"), F.array("part")).otherwise(F.concat(F.array("part"), others))
        visits = known.withColumn("own", F.col("part")).withColumn("part", F.explode(stops)).withColumn("home", F.expr("part = own"))
        near = near.union(_compare(visits, percent)).distinct()

    # Most lines occur once and match nothing: they stay where they are.
    repeated = firsts.where("lines > 1").select("a", "b", "first") \
        .join(near.withColumn("near", F.lit(True)), ["a", "b"], "full").checkpoint()
    judged = lines.where(holds_id(id_filter(repeated.select("a")))("a")).select("row", "line", "a", "b").join(repeated, ["a", "b"])
    is_first = (F.col("first.row") == F.col("row")) & (F.col("first.line") == F.col("line"))
    return judged.where(F.col("near") | ~is_first).select("row", "line").distinct()


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every row of ``docs(doc_id, text, ...)`` without the lines that match an earlier line, and ``removed_lines``.

    Lines match if their sets of five-word runs have a Jaccard similarity of
    ``percent`` percent or more; a line of fewer words matches only the same
    words. Case (A-Z) and spacing don't count. Earlier means a smaller doc_id,
    or further up in the same text; the first of each kind stays. Lines
    without words stay. A text may end up empty; null stays null. Rows that
    are equal in id and text count as one and keep the same lines. An existing
    column ``removed_lines`` is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != "removed_lines"]
    row = F.xxhash64("doc_id", "text")
    plain = docs.where("text is not null").select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    gone = repeated_lines(plain, percent).groupBy("row").agg(F.collect_list("line").alias("gone")).checkpoint()
    packed = docs.select(F.struct(*columns).alias("doc"), row.alias("row"))
    maybe, rest = split_by_ids(packed, "row", gone.select("row"))  # most texts stay where they are
    packed = maybe.join(gone, "row", "left").unionByName(rest.withColumn("gone", F.lit(None).cast("array<int>")))
    left = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    return packed.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in columns],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
