"""SimHash groups, periodic runs and vector codes on made-up rows, against plain-Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobtide.llm import jobs, periodic
from jobtide.llm.simhash import position_sets, simhash_duplicates
from jobtide.llm.vector_codes import compress_vectors


def _fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _smallest(prints: list[int], bits: int) -> list[int]:
    """The smallest index connected to each, by comparing all pairs."""
    smallest, changed = list(range(len(prints))), True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if smallest[i] != smallest[j] and (prints[i] ^ prints[j]).bit_count() <= bits:
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
                    changed = True
    return smallest


@pytest.mark.parametrize("room, many", [(16_384, 1 << 27), (7, 1 << 27), (16_384, 0)])
def test_simhash_groups_equal_all_pairs(spark, room, many):
    rng = random.Random(4)
    texts = [None, "", " \n", "One two", "one  TWO", "ß Łódź 北京 x y", "long " * 300_000]
    for _ in range(45):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(60, 200))]
        for _ in range(rng.randrange(1, 7)):
            base = [f"x{rng.randrange(9)}" if rng.random() < 0.01 else word for word in base]
            texts.append("\t".join(base))
    prints = [_fingerprint(text, 4) for text in texts]
    smallest = _smallest(prints, 4)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(docs, 4, 4, room, many).collect()}
    assert got == {i: (f"{p:016x}", smallest[i]) for i, p in enumerate(prints)}
    assert len(set(smallest)) < len(set(prints)) - 5


def test_simhash_of_repeated_null_and_missing_rows(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "other"), (7, "other"), (3, "A  b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash_duplicates(docs).collect()) == [(0, 3), (3, 3), (7, 3), (7, 7), (7, 7)]
    assert simhash_duplicates(docs.where("false")).count() == 0


def test_any_shared_positions_include_an_indexed_set():
    from itertools import combinations

    for width, guaranteed in ((2, 4), (3, 4), (2, 5)):
        sets = position_sets(width, guaranteed)
        assert all(any(set(s) <= set(places) for s in sets) for places in combinations(range(8), guaranteed))


def _runs(words: list) -> list[tuple[int, int, int]]:
    """All periodic runs by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            end = i
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(12, 2 * period):
                found.setdefault((i, end + period - i), period)
            i = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts() -> list[str | None]:
    rng = random.Random(1)
    texts: list[str | None] = [None, "", " ", "same " * 5_000, "a a a a a a a a a a a b"]
    for i in range(60):
        n, kind = rng.randrange(400), i % 4
        words = [rng.choice("ab" if kind == 0 else "abcdefghijklmnop") for _ in range(n)]
        if kind == 1:
            start = rng.randrange(n + 1)
            period = 1 + (n - start) // (3 + rng.randrange(8))
            words = [words[j] if j < start else words[start + (j - start) % period] for j in range(n)]
        elif kind == 2:
            words = [("x" if j % rng.choice([50, 51]) else "y") for j in range(n)]
        elif kind == 3:
            words = (words[:rng.randrange(1, 90)] * 10)[:n]
        texts.append(" é \n".join(words))
    one, other = "a", "ab"
    while len(other) < 700:
        one, other = other, other + one
    return [*texts, " ".join(other)]


@pytest.mark.parametrize("largest", [1 << 14, 16])
def test_periodic_runs_equal_all_periods(spark, monkeypatch, largest):
    monkeypatch.setattr(periodic, "LARGEST", largest)
    texts = _texts()
    for text in texts:  # in this process, where the patched size holds
        words = (text or "").encode().split()
        if len(words) > 1_000:
            continue
        numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
        found = periodic.periodic_runs(np.array([*(numbers[w] for w in words), -1]), np.array([0, len(words) + 1]))
        assert [(a, b - a, q) for a, b, q in found.tolist()] == _runs(words)


def test_runs_and_collapsed_texts(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id int, text string, runs int")
    got = {r.doc_id: r for r in periodic.find_periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _runs(words) if len(words) < 1_000 else [(0, 5_000, 1)]
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), runs)
        assert got[i].collapsed == b" ".join(w for j, w in enumerate(words) if j not in dropped).decode()
    digests = {r.doc_id: r for r in jobs.periodic_run_digests(docs).collect()}
    assert (digests[3].n_runs, digests[3].start, digests[3].length, digests[3].period, digests[3].exponent_milli) == (1, 0, 5_000, 1, 5_000_000)
    assert (digests[0].n_runs, digests[0].start, digests[0].exponent_milli) == (0, None, None)
    assert periodic.find_periodic_runs(docs.where("false")).count() == 0


def _codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int) -> dict[int, tuple[str, int]]:
    width = len(next(iter(vectors.values()))) // parts
    code, error = {i: "" for i in vectors}, {i: 0 for i in vectors}
    for position in range(parts):
        own = {i: vector[position * width:(position + 1) * width] for i, vector in sorted(vectors.items())}
        book = list(own.values())[:entries]
        for last in [False] * rounds + [True]:
            nearest = {i: min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book)) for i, part in own.items()}
            if last:
                break
            for k in range(len(book)):
                members = [own[i] for i, (_, entry) in nearest.items() if entry == k]
                book[k] = [sum(column) // len(members) for column in zip(*members)] if members else book[k]
        for i, (distance, k) in nearest.items():
            code[i] += f"{k:02x}"
            error[i] += distance
    return {i: (code[i], error[i]) for i in vectors}


@pytest.mark.parametrize("n, parts", [(300, 8), (5, 2)])
def test_codes_equal_plain_python(spark, n, parts):
    rng = random.Random(n)
    vectors = {i: [rng.choice([-0.7, 0.1, rng.uniform(-2, 2)]) for _ in range(16)] for i in range(n)}
    rows = [(i, v, rng.choice([1, None])) for i, v in vectors.items()]
    broken = [(900, None, 1), (901, [1.0, None] * 8, 1), (902, [float("nan")] * 16, 1), (903, [float("inf")] * 16, 1), (904, [], 1), (905, [1.0] * 24, 1)]
    table = spark.createDataFrame(rows + broken, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit(1)).repartition(5)
    codes, codebooks = compress_vectors(table, parts, 16, 6, 4096)
    expected = _codes({i: [int(np.floor(4096 * x)) for x in v] for i, v in vectors.items()}, parts, 16, 6)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert codebooks.shape == (parts, min(n, 16), 16 // parts)


def test_codes_of_nothing_and_of_repeated_rows(spark, scratch_dir):
    table = spark.createDataFrame([(1, [0.5] * 8, None)] * 3 + [(None, [0.25] * 8, 2)], "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = jobs.vector_codes(spark, scratch_dir).collect()
    assert sorted((r.vec_id or 0, r.error, r.label_error) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (1, 0, 0)]
    codes, codebooks = compress_vectors(table.where("false"))
    assert codes.count() == 0 and codebooks is None
