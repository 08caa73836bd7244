"""Interpolated modified Kneser-Ney over word pairs, with counts that are spread over many tasks.

The counts of all learned texts lie in shards by a pair's first word, so no
table has to fit anywhere as a whole. Texts are read in chunks. Each chunk asks
every shard once for its distinct pairs, and the answers are joined to the
chunk's texts. A word is any run without white space, in the case it was
written in; characters of scripts without spaces count as words of their own.

Words are known by 32 bits of their hash. Chunks ask for pairs by 32 bits more
within a shard; as shards are equally large for any corpus, hardly one unknown
pair in some thousands is taken for a known one. Sorted numbers travel as
compressed differences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.hashing import mix, word_hashes
from jobtide.llm.words import slices
from jobtide.operators.ranking import checkpoint_and_clean

#: Words of a chunk, bytes of text for each shard, and for each task that counts.
CHUNK, SHARD, COUNTED = 2_500_000, 24_000_000, 128_000_000
#: Words that are worked on at a time, to keep arrays small.
BLOCK = 1 << 19
_WORD = np.uint64(32)
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff])")


def word_codes(text: str | None) -> np.ndarray:
    """The code of each word of ``text``, never 0, and a 0 behind the last one; nothing for a text without words."""
    parts = [word_hashes(_UNSPACED.sub(r" \1 ", part), fold_case=False)[0] >> _WORD for part in slices(text or "")]
    codes = np.maximum(np.concatenate(parts), np.uint64(1)).astype(np.uint32)
    return np.append(codes, np.uint32(0)) if len(codes) else codes


def _pairs(stream: np.ndarray, before: int = 0) -> np.ndarray:
    """Each word with the one before it, which makes the higher half."""
    return np.append(np.uint32(before), stream[:-1]).astype(np.uint64) << _WORD | stream


def _pair_blocks(stream: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The pairs of a long stream, some at a time, each time with the place of the first."""
    for at in range(0, len(stream), BLOCK):
        yield at, _pairs(stream[at:at + BLOCK], stream[at - 1] if at else 0)


def _number(stream: np.ndarray) -> int:
    """A signed long made from all pairs of a chunk."""
    total = sum(int(mix(pairs).sum(dtype=np.uint64)) for _, pairs in _pair_blocks(stream))
    return (total + (1 << 63)) % (1 << 64) - (1 << 63)


def _keys(stream: np.ndarray, shards: int) -> np.ndarray:
    """What a chunk asks for to learn of each word's pair: its shard in the higher half, and bits of its hash."""
    keys = np.empty(len(stream), np.uint64)
    for at, pairs in _pair_blocks(stream):
        keys[at:at + BLOCK] = (pairs >> _WORD) * np.uint64(shards) >> _WORD << _WORD | mix(pairs) >> _WORD
    return keys


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers of 64 bits by the planes of their bytes."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def _split(values: np.ndarray, starts: list[int]) -> list[np.ndarray]:
    """Sorted values, cut before each of ``starts``."""
    return np.split(values, np.searchsorted(values, np.array(starts, np.uint64)))


def _first_words(shards: int) -> list[int]:
    """The smallest word of each shard but the first."""
    return [-(-(i << 32) // shards) for i in range(1, shards)]


def _count(texts: DataFrame, shards: int) -> DataFrame:
    """``(shard, pairs, times, turned)``: sorted distinct pairs of ``texts(text)``, how often each occurs, and pairs with the later word first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            pairs, times = np.unique(_pairs(np.concatenate(held)), return_counts=True)
            turned = np.sort(pairs << _WORD | pairs >> _WORD)
            starts = [word << 32 for word in _first_words(shards)]
            return pa.RecordBatch.from_arrays([
                pa.array(range(shards), pa.int32()),
                pa.array([_pack_sorted(part) for part in _split(pairs, starts)], pa.binary()),
                pa.array([_pack(part) for part in np.split(times, np.searchsorted(pairs, np.array(starts, np.uint64)))], pa.binary()),
                pa.array([_pack_sorted(part) for part in _split(turned, starts)], pa.binary()),
            ], names=["shard", "pairs", "times", "turned"])

        for batch in batches:
            for text in batch.column("text"):
                held.append(word_codes(text.as_py()))
                size += len(held[-1])
                if size > CHUNK:
                    yield rows()
                    held, size = [], 0
        if size:
            yield rows()

    return texts.select("text").mapInArrow(count, "shard int, pairs binary, times binary, turned binary")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.Table, list[int]]]:
    """Texts in chunks: the chunk's number, all words, the other columns and each text's number of words.

    The ends of texts count as words.
    """
    waiting, held, size = [], [], 0

    def chunk() -> tuple[int, np.ndarray, pa.Table, list[int]]:
        stream, sizes = np.concatenate(held), [len(codes) for codes in held]
        held.clear()
        return _number(stream), stream, pa.Table.from_batches(waiting), sizes

    for batch in batches:
        start, rest = 0, batch.drop_columns("text")
        for at, text in enumerate(batch.column("text"), 1):
            held.append(word_codes(text.as_py()))
            size += len(held[-1])
            if size > CHUNK:
                waiting.append(rest.take(pa.array(range(start, at))))
                yield chunk()
                waiting, held, size, start = [], [], 0, at
        if start < len(batch):
            waiting.append(rest.take(pa.array(range(start, len(batch)))))  # a copy, as a slice would hold on to the texts
    if held:
        yield chunk()


def _answer(rows: pa.Table) -> pa.Table:
    """Counts from one shard for every chunk that asks.

    ``times`` has the count of each pair. ``facts`` has, for each word, how many different words stand before it, how often it occurs, and
    how many pairs it begins that occur once, twice and more often. ``seen``
    adds up the whole shard: pairs that occur 1 to 4 times, words with 1 to 4
    different ones before them, words, and pairs.
    """
    asks = rows.filter(pc.is_valid(rows["chunk"]))
    learned = rows.filter(pc.is_null(rows["chunk"]))
    none = np.empty(0, np.uint64)
    pairs, at = np.unique(np.concatenate([none, *[_unpack_sorted(x.as_py()) for x in learned["pairs"]]]), return_inverse=True)
    times = np.bincount(at, np.concatenate([none, *[_unpack(x.as_py()) for x in learned["times"]]]), len(pairs)).astype(np.int64)
    turned = np.unique(np.concatenate([none, *[_unpack_sorted(x.as_py()) for x in learned["turned"]]]))
    words, before = np.unique(turned >> _WORD, return_counts=True)
    first = np.searchsorted(words, pairs >> _WORD)  # each word is the first of a pair, as texts have an end
    facts = np.stack([before, *[np.bincount(first, kind, len(words)) for kind in (times, times == 1, times == 2, times > 2)]]).astype(np.int64)
    seen = [*[int((times == n).sum()) for n in range(1, 5)], *[int((before == n).sum()) for n in range(1, 5)], len(words), len(turned)]

    hashes = mix(pairs) >> _WORD
    order = np.argsort(hashes)
    hashes, times = hashes[order], times[order]

    def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        return np.where(known[place] == keys, values[..., place], 0) if len(known) else np.zeros((*values.shape[:-1], len(keys)), np.int64)

    found, about = [], []
    for keys, asked in zip(asks["pairs"], asks["words"]):
        found.append(_pack(look_up(_unpack_sorted(keys.as_py()), hashes, times)))
        about.append(_pack(look_up(_unpack_sorted(asked.as_py()), words, facts).ravel()))
    return pa.table([asks["chunk"], asks["shard"], pa.array(found, pa.binary()), pa.array(about, pa.binary()),
                     pa.array([seen] * len(asks), pa.list_(pa.int64()))], names=["of", "shard", "times", "facts", "seen"])


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if not seen.all():
        return np.array([0, 0.5, 0.75, 0.75])
    share = seen[0] / (seen[0] + 2 * seen[1])
    return np.array([0, *[min(max(i - (i + 1) * share * seen[i] / seen[i - 1], 0.05), i - 0.05) for i in (1, 2, 3)]])


def _estimates(words: np.ndarray, answers: pa.Table) -> list[np.ndarray] | None:
    """What a chunk's probabilities are made of, nothing if no text was learned.

    For each of its pairs, in the order of their keys, the discounted count. For each of
    its distinct ``words`` how often it occurs, the share it leaves to shorter contexts, and its own probability without context.
    """
    by_shard = {shard: i for i, shard in enumerate(answers["shard"].to_pylist())}  # equal chunks get equal answers
    order = [by_shard[shard] for shard in sorted(by_shard)]
    seen = np.sum([answers["seen"][i].as_py() for i in order], axis=0)
    *classes, known, pairs = seen[4:]
    if not pairs:
        return None
    facts = np.empty((5, len(words)), np.int64)
    facts[:, np.argsort(words)] = np.concatenate([_unpack(answers["facts"][i].as_py()).reshape(5, -1) for i in order], axis=1)
    before, total, *kinds = facts
    off = _discounts(np.array(classes))
    spare = off[1] * classes[0] + off[2] * classes[1] + off[3] * (known - classes[0] - classes[1])
    shorter = (before - off[np.minimum(before, 3)] + spare / (known + 1)) / pairs  # one more word stands for all unknown ones
    off = _discounts(seen[:4])
    counts = []
    for i in order:
        times = _unpack(answers["times"][i].as_py()).astype(np.int64)
        counts.append(times - off[np.minimum(times, 3)])
    total = np.maximum(total, 1)
    return [np.concatenate(counts), total, np.where(before > 0, off[1:] @ np.array(kinds), 1) / total, shorter]


def score_texts(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """The columns of ``docs`` with ``total``, ``words`` and ``repeated`` in place of ``text``.

    ``total`` is minus the log probability of the text's words and its end
    under a model of ``learned(text)``, ``words`` how many these are; both are
    0 for texts without words, and ``total`` is if nothing was learned.
    ``repeated`` counts the words that follow the same word as earlier in the text.
    ``docs`` is read twice and must have the same rows in the same order each time.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD) + 1
    others = docs.drop("text").dtypes
    names = [name for name, _ in others]
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in others)
    lists = ", ".join(f"`{name}` array<{kind}>" for name, kind in others)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, stream, *_ in _chunks(batches):
            keys = _distinct(_keys(stream, shards))
            pairs = [_pack_sorted(part & np.uint64(0xFFFFFFFF)) for part in _split(keys, [i << 32 for i in range(1, shards)])]
            words = [_pack_sorted(part) for part in _split(_distinct(stream), _first_words(shards))]
            yield pa.RecordBatch.from_arrays([pa.array([chunk] * shards), pa.array(range(shards), pa.int32()), pa.array(pairs, pa.binary()),
                                              pa.array(words, pa.binary())], names=["chunk", "shard", "pairs", "words"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, stream, rows, sizes in _chunks(batches):
            words, times = np.unique(stream, return_counts=True)
            order = np.argsort(-np.frexp(times)[1], kind="stable")  # frequent words get small numbers, which take less space
            number = np.empty(len(words), np.int32)
            number[order] = np.arange(len(words))
            places = np.concatenate([number[np.searchsorted(words, stream[at:at + BLOCK])] for at in range(0, len(stream) + 1, BLOCK)])
            whole = [pa.array([column.to_pylist()], pa.list_(column.type)) for column in rows.columns]
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([_pack_sorted(words[order])], pa.binary()), pa.array([_pack(places)], pa.binary()),
                                              pa.array([sizes], pa.list_(pa.int64())), *whole], names=["chunk", "words", "places", "sizes", *names])

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if len(texts) and not len(answers):
            raise RuntimeError("The documents changed between two readings")
        parts = []
        for row in range(len(texts)):
            words = _unpack_sorted(texts["words"][row].as_py()).astype(np.uint32)
            places = _unpack(texts["places"][row].as_py()).astype(np.int32)
            sizes = texts["sizes"][row].values.to_numpy()
            ends = np.append(0, np.cumsum(sizes))
            keys = _keys(words[places], shards)
            asked, model = _distinct(keys), _estimates(words, answers) if len(places) else None
            total, repeated = np.zeros(len(sizes)), np.zeros(len(sizes), np.int64)
            cuts = [*np.unique(np.searchsorted(ends, range(0, len(places), BLOCK))).tolist(), len(sizes)]
            for a, b in zip(cuts, cuts[1:]):  # whole texts
                here = slice(ends[a], ends[b])
                of, at = np.repeat(np.arange(b - a), sizes[a:b]), np.searchsorted(asked, keys[here])
                repeated[a:b] = sizes[a:b] - np.bincount(_distinct(of * len(asked) + at) // max(len(asked), 1), minlength=b - a)
                if model:
                    counts, times, held, shorter = model
                    last = places[here]
                    first = np.append(places[ends[a] - 1], last[:-1])  # each text begins after the end of another
                    total[a:b] = np.bincount(of, -np.log(counts[at] / times[first] + held[first] * shorter[last]), b - a)
            columns = [*[texts[name][row].values for name in names], pa.array(total), pa.array(sizes), pa.array(repeated)]
            parts.append(pa.table(columns, names=[*names, "total", "words", "repeated"]))
        return pa.concat_tables(parts)

    counts = _count(learned.coalesce(int(size // COUNTED) + 1), shards).withColumn("chunk", F.lit(None).cast("long"))
    asked = docs.mapInArrow(ask, "chunk long, shard int, pairs binary, words binary")
    answers = checkpoint_and_clean(counts.unionByName(asked, allowMissingColumns=True).groupBy("shard") \
        .applyInArrow(_answer, "of long, shard int, times binary, facts binary, seen array<long>"))  # before the texts take their space
    return docs.mapInArrow(keep, f"chunk long, words binary, places binary, sizes array<long>, {lists}").groupBy("chunk") \
        .cogroup(answers.groupBy("of")).applyInArrow(add_up, f"{kinds}, total double, words long, repeated long")
