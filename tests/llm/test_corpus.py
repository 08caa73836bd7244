"""Corpus operators on small made-up rows, against plain-Python versions."""

from __future__ import annotations

import json

import corpus_pipeline
from jobtide.llm.bpe import byte_letters
from jobtide.llm.exact_dedup import exact_duplicates
from jobtide.llm.licenses import scan_licenses
from jobtide.llm.line_dedup import drop_repeated_lines
from jobtide.llm.ngram_join import near_duplicates, similar_links
from jobtide.llm.packing import pack
from jobtide.llm.vector_search import top_products
from pyspark.sql import functions as F

WORDS = " ".join(f"w{i}" for i in range(60))


def test_exact_duplicates_survive_hash_clashes(spark):
    rows = [(1, "a b"), (2, "a \n b"), (3, None), (4, ""), (5, "x" * 40_000), (6, "x" * 40_000), (7, "x" * 39_999 + "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.keep_id for r in exact_duplicates(docs, lambda b: F.length(b).cast("long") % 2).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7}


def test_near_duplicates_and_split_blocks(spark):
    rows = [(1, WORDS), (2, WORDS + " end"), (3, WORDS.upper()), (4, "other words"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for chars in (10, 1_000_000):
        got = {r.doc_id: r.component_id for r in near_duplicates(docs, group_chars=chars).collect()}
        assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}
    assert similar_links([], 80) == []


def test_later_lines_go(spark):
    docs = spark.createDataFrame([(1, WORDS + "\nmine"), (2, "own\n" + WORDS + " end"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: WORDS + "\nmine", 2: "own", 3: None}


def test_license_labels(spark):
    docs = spark.createDataFrame([(1, "Under CC-BY 4.0"), (2, None), (3, "by cc")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.first_word, r.labels) for r in scan_licenses(docs).collect()}
    assert got == {1: (5, 1, "cc-by"), 2: (0, None, ""), 3: (2, None, "")}


def test_top_products_leave_out_broken_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, 0.0]), (3, [float("nan"), 9.0]), (4, None)]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 32768), (0, 2, 2, 32768)]


def test_packing_keeps_every_piece():
    pieces = [(i, 0, n) for i, n in enumerate([0, 5, 8, 3, 1, 7])]
    bins = pack(pieces, (4, 8), 1, 1_000)
    assert sorted(p for _, held in bins for p in held) == pieces
    assert all(sum(p[2] for p in held) <= size for size, held in bins)


def test_sequences_are_filled_by_tokens(spark, tmp_path, monkeypatch):
    # A made-up vocabulary of single bytes and one merged pair.
    vocabulary = {letter: i for i, letter in enumerate([*byte_letters(), "ab"])}
    stored = {"added_tokens": [], "model": {"vocab": vocabulary, "merges": ["a b"]}}
    (tmp_path / "byte_bpe_50k.json").write_text(json.dumps(stored), "utf-8")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([(1, "北" * 3_000), (2, "abab ab"), (3, None)], "doc_id long, text string")
    bins = corpus_pipeline.pack(spark, docs, "").collect()
    assert sorted(tuple(p) for b in bins for p in b.pieces) == [(1, 0, 8_192), (1, 8_192, 808), (2, 0, 4), (3, 0, 0)]
    assert all(b.used <= b.capacity for b in bins)
