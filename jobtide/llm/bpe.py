"""Byte-level BPE encoding and decoding, many pre-tokens at a time.

The distinct pre-tokens of a batch are merged side by side. Short ones are rows
of a matrix: each step merges the leftmost pair of lowest rank in every row and
closes the gap. Long ones have a segment tree over adjacent pair ranks: column ``w`` of the
tree belongs to pre-token ``w``, each leaf holds the rank and place of the pair
that starts there, and each parent the smaller of its children. The root is then
the leftmost pair of lowest rank. A merge changes three leaves and their
ancestors, so even a single very long pre-token costs a logarithm per merge.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space, as PRE_TOKEN understands it.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Words with the space before them, and stretches of white space. Every pre-token lies within one of these.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NO_PAIR, NO_RANK = np.iinfo(np.int64).max, np.iinfo(np.int32).max
#: Bytes up to which a pre-token is short. Finding the best pair takes as many steps as there are bytes.
SHORT = 32
#: Pre-tokens whose ids a task remembers, and characters it reads before it merges the new ones.
REMEMBERED, BATCH_CHARS = 400_000, 2_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class Tokenizer:
    """Encoder and decoder for the ``tokenizer.json`` of a byte-level BPE model, given as text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        letters = byte_letters()
        value = {letter: b for b, letter in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.pieces = {i: bytes(value[c] for c in token) for token, i in vocabulary.items() if i not in self.special.values()}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.numbers = {i: str(i) for i in self.pieces}
        self.byte_ids = np.array([vocabulary[letter] for letter in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.width = max(self.pieces) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        pairs = np.arange(1 << 16)
        self.byte_ranks = self._ranks(self.byte_ids[pairs >> 8], self.byte_ids[pairs & 255])
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.finder = regex.compile(PRE_TOKEN)
        self.known: dict[str, tuple[int, ...]] = {}
        self.sizes: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NO_RANK where it can't merge or ``right`` is -1."""
        wanted = left.astype(np.int64) * self.width + right
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((right >= 0) & (self.keys[found] == wanted), self.rank_order[found], NO_RANK)

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Rank and place of each pair in one number; NO_PAIR where it can't merge or ``right`` is -1."""
        ranks = self._ranks(left, right)
        return np.where(ranks == NO_RANK, NO_PAIR, ranks * size + at)

    def _merge_short(self, words: list[bytes], size: int) -> np.ndarray:
        """A row of ids for each word of at most ``size`` bytes, filled up with -1."""
        values = np.frombuffer(b"".join([word.ljust(size + 1, b"\0") for word in words]), np.uint8).reshape(-1, size + 1)
        columns, lengths = np.arange(size + 1), np.array([len(word) for word in words])[:, None]
        done = np.where(columns < lengths, self.byte_ids[values], -1).astype(np.int32)
        ranks = np.full(done.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self.byte_ranks[values[:, :-1].astype(np.int32) << 8 | values[:, 1:]]
        ranks[columns >= lengths - 1] = NO_RANK
        live, ids = np.arange(len(words)), done.copy()
        while len(live):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(live)), at]
            merges = best != NO_RANK
            if not merges.all():
                done[live[~merges]] = ids[~merges]
                live, ids, ranks, at, best = (part[merges] for part in (live, ids, ranks, at, best))
            rows, after = np.arange(len(live)), columns[:-1] > at[:, None]
            ids[:, :-1] = np.where(after, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(after, ranks[:, 1:], ranks[:, :-1])
            ids[rows, at] = self.merged[best]
            for place in (np.maximum(at - 1, 0), at):
                ranks[rows, place] = self._ranks(ids[rows, place], ids[rows, place + 1])
        return done

    def _merge_long(self, words: list[bytes], size: int) -> np.ndarray:
        """A row of ids for each word of at most ``size`` bytes, a power of two; -1 where a byte's id was merged away."""
        lengths = np.array([len(w) for w in words])
        ids = np.full((size + 1, len(words)), -1, np.int64)  # the last row stands for "no neighbour"
        for w, word in enumerate(words):
            ids[:len(word), w] = self.byte_ids[np.frombuffer(word, np.uint8)]
        after = np.repeat(np.arange(1, size + 1)[:, None], len(words), 1)
        after[lengths - 1, np.arange(len(words))] = size
        before = np.vstack([np.full(len(words), size), np.repeat(np.arange(size - 1)[:, None], len(words), 1),
                            np.full(len(words), size)])
        tree = np.empty((2 * size, len(words)), np.int64)
        tree[size:] = self._leaves(ids[:-1], ids[1:], np.arange(size)[:, None], size)
        level = size
        while level > 1:
            tree[level // 2:level] = np.minimum(tree[level:2 * level:2], tree[level + 1:2 * level:2])
            level //= 2
        live = np.flatnonzero(tree[1] != NO_PAIR)
        while len(live):
            rank, at = np.divmod(tree[1, live], size)
            gone = after[at, live]
            follower, leader = after[gone, live], before[at, live]
            ids[at, live], ids[gone, live] = self.merged[rank], -1
            after[at, live] = follower
            before[follower, live] = at
            changes = [(gone, np.full(len(live), NO_PAIR)), (at, self._leaves(ids[at, live], ids[follower, live], at, size))]
            first = leader == size
            pair = self._leaves(ids[leader, live], ids[at, live], leader, size)
            changes.append((np.where(first, at, leader), np.where(first, changes[1][1], pair)))
            nodes = []
            for place, leaf in changes:
                tree[size + place, live] = leaf
                nodes.append(size + place)
            while nodes[0][0] > 1:
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[node, live] = np.minimum(tree[2 * node, live], tree[2 * node + 1, live])
            live = live[tree[1, live] != NO_PAIR]
        return np.ascontiguousarray(ids[:-1].T)

    def _merged(self, pre_tokens: set[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Pre-tokens of similar length together, and a row with the ids of each, where they are 0 or more."""
        by_size: dict[int, list[str]] = {}
        for token in pre_tokens:
            length = len(token.encode())
            by_size.setdefault((length + 3) // 4 * 4 if length <= SHORT else 1 << (length - 1).bit_length(), []).append(token)
        for size, tokens in by_size.items():
            step = max(1, 500_000 // size)
            for start in range(0, len(tokens), step):
                part = tokens[start:start + step]
                yield part, (self._merge_short if size <= SHORT else self._merge_long)([t.encode() for t in part], size)

    def learn(self, pre_tokens: set[str]) -> None:
        """Work out the ids of pre-tokens not seen yet."""
        for part, columns in self._merged(pre_tokens - self.known.keys()):
            kept = columns >= 0
            flat, ends = columns[kept].tolist(), np.cumsum(kept.sum(1)).tolist()
            self.known.update(zip(part, [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]))

    def forget(self) -> None:
        """Give back the memory of all pre-tokens worked out so far."""
        self.known, self.sizes = {}, {}

    def split(self, text: str) -> list[list[str] | int]:
        """Pre-tokens of each stretch of ordinary text, and the ids of special tokens between them."""
        parts = self.splitter.split(text) if self.splitter else [text]
        return [self.special[part] if i % 2 else self.finder.findall(part) for i, part in enumerate(parts)]

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each text; strings of special tokens become those tokens."""
        parts = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*[part for text in parts for part in text if isinstance(part, list)]))
        for text in parts:
            yield list(chain.from_iterable(
                [part] if isinstance(part, int) else chain.from_iterable(map(self.known.__getitem__, part))
                for part in text))

    def count_batch(self, texts: list[str]) -> Iterator[int]:
        """How many ids each text has, without listing them: most chunks of a text have been counted before."""
        chunks = [None if any(token in text for token in self.special) else CHUNK.findall(text) for text in texts]
        if len(self.sizes) > REMEMBERED:
            self.sizes.clear()
        new = list(set().union(*filter(None, chunks)) - self.sizes.keys())
        # Most chunks are a plain word, which is one pre-token. The others are counted by theirs.
        mixed = [chunk for chunk in new if not (chunk.isascii() and chunk.removeprefix(" ").isalpha())]
        tokens, ends = [], [0]  # one list for all, as Python's garbage collector visits each list again and again
        for chunk in mixed:
            tokens += self.finder.findall(chunk)
            ends.append(len(tokens))
        for part, columns in self._merged(set(new).difference(mixed).union(tokens) - self.sizes.keys()):
            self.sizes.update(zip(part, (columns >= 0).sum(1).tolist()))
        before = np.cumsum([0, *map(self.sizes.__getitem__, tokens)])
        self.sizes.update(zip(mixed, np.diff(before[ends]).tolist()))
        for text, found in zip(texts, chunks):
            yield len(next(self.encode_batch([text]))) if found is None else sum(map(self.sizes.__getitem__, found))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a ``tokenizer.json``, read on the driver; without a path, that in the folder ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    group, chars = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        chars += len(group[-1])
        if chars > BATCH_CHARS:
            yield group
            group, chars = [], 0
    yield group


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``; null texts have no ids."""
    return _per_text(docs, definition, "ids array<int>", lambda tokenizer, texts: ((ids,) for ids in tokenizer.encode_batch(texts)))


def token_lengths(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, length)`` in tokens for every row of ``docs(doc_id, text)``; null texts have none."""
    return _per_text(docs, definition, "length long", lambda tokenizer, texts: ((size,) for size in tokenizer.count_batch(texts)))


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: encodes every text, decodes the ids, and returns digests.

    The first digest is of the decimal ids joined by commas, the second of
    the decoded text in UTF-8. Null texts count as empty.
    """

    def digest(tokenizer: Tokenizer, texts: list[str]) -> Iterator[tuple]:
        for ids in tokenizer.encode_batch(texts):
            joined = ",".join(map(tokenizer.numbers.__getitem__, ids))
            yield (len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                   hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())

    return _per_text(docs, definition, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _per_text(docs: DataFrame, definition: str, columns: str, results) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``results(tokenizer, texts)`` yields for each text."""
    # A vocabulary file of a few MB. Each worker process keeps its tokenizer there for its next task.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = docs.sparkSession.createDataFrame([], f"doc_id {kind}, {columns}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        tokenizer = shared.value.get("tokenizer") or shared.value.setdefault("tokenizer", Tokenizer(shared.value["definition"]))
        for batch in batches:
            at = 0
            for group in _groups(batch.column("text")):
                rows = list(results(tokenizer, group))
                values = list(zip(*rows)) or [()] * (len(arrow) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(group)), *[pa.array(v, f.type) for v, f in zip(values, list(arrow)[1:])]],
                    schema=arrow)
                at += len(group)
        tokenizer.forget()  # the worker may go on with other jobs, which need the memory

    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(run, schema)
