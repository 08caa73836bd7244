"""Corpus operators on made-up random rows, against all-pairs comparisons, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from jobtide.llm import line_dedup, ngram_join
from jobtide.llm.bpe import round_trip, token_lengths
from jobtide.llm.line_dedup import drop_repeated_lines
from jobtide.llm.members import holds_id, id_filter, with_labels, without_ids
from jobtide.llm.ngram_join import near_duplicates
from jobtide.llm.quality import score_quality
from jobtide.llm.toxicity import score_toxicity
from jobtide.llm.warc import archived_pages, payload_digest, read_archives, write_archives


def _varied(rng: random.Random, originals: int, copies: int, words: int) -> list[str]:
    """Random texts and copies of them with a few other words."""
    texts = []
    for _ in range(originals):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, words))]
        for _ in range(rng.randrange(1, copies)):
            changed = list(base)
            for _ in range(rng.randrange(3)):
                changed[rng.randrange(len(base))] = f"x{rng.randrange(50)}"
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    return texts


def _runs(text: str, size: int) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _similar(a: set, b: set, percent: int) -> bool:
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def _components(sets: list[set], percent: int) -> list[int]:
    """The smallest index that each set is connected to, by comparing all pairs."""
    smallest = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i in range(len(sets)):
            for j in range(i):
                if smallest[i] != smallest[j] and _similar(sets[i], sets[j], percent):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
                    changed = True
    return smallest


def test_near_duplicates_equal_all_pairs(spark):
    texts = _varied(random.Random(5), 60, 6, 120)
    sets = [_runs(t, 4) for t in texts]
    smallest = _components(sets, 85)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=4, percent=85).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in range(len(texts))}


def test_texts_made_of_common_passages_are_compared_in_bounded_groups(spark, monkeypatch):
    rng = random.Random(11)
    passages = [" ".join(f"p{i}w{j}" for j in range(40)) for i in range(12)]
    texts = [" ".join(rng.sample(passages, 3)) + f" end{i % 90}" for i in range(120)]
    texts += [text + " more" for text in texts[:20]]
    compare, room = ngram_join.similar_links, 40  # texts of about 120 n-grams that fit one group

    def bounded(sets, percent, groups=None):
        assert sum(map(len, sets)) <= 1.5 * room * 120, "too many texts in one group"
        return compare(sets, percent, groups)

    monkeypatch.setattr(ngram_join, "similar_links", bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, words=4, percent=85, group_chars=room * max(map(len, texts))).collect()}
    assert got == dict(enumerate(_components([_runs(t, 4) for t in texts], 85)))


@pytest.mark.parametrize("group", [4_000, 3])
def test_line_dedup_equals_all_pairs(spark, group, monkeypatch):
    monkeypatch.setattr(line_dedup.repeated_lines, "__defaults__", (80, group))
    held = line_dedup.Part.__init__

    def bounded(self, sets, *rest):
        assert len(sets) <= max(3 * group, 12), "too many lines in one part"
        held(self, sets, *rest)

    monkeypatch.setattr(line_dedup.Part, "__init__", bounded)
    lines = _varied(random.Random(6), 40, 6, 60)
    common = " ".join(f"c{i}" for i in range(40))  # lines that share a passage without being similar
    lines += [f"{common} {' '.join(f'e{i % 60}n{j}' for j in range(30))}" for i in range(70)]
    texts = ["\n".join(lines[i:i + 3]) for i in range(0, len(lines), 3)]
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        left = []
        for line in text.split("\n"):
            own = _runs(line, 5)
            if not any(_similar(own, other, 80) for other in earlier):
                left.append(line)
            earlier.append(own)
        expected[i] = "\n".join(left)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == expected


def test_labels_and_rejected_ids_that_share_a_bit(spark):
    far = 1 << 26  # ids this far apart share their bit
    docs = spark.createDataFrame([(i + far * j, f"{i} {j}") for i in range(4) for j in range(2)] + [(None, "none")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (far, 1), (1, 1), (2, 0), (2 + far, 0)], "doc_id long, label int")
    assert sorted(tuple(r) for r in with_labels(docs, labels).collect()) == \
        [(0, "0 0"), (0, "2 0"), (0, "2 1"), (1, "0 1"), (1, "1 0")]
    assert "EvalPython" not in with_labels(docs, labels)._jdf.queryExecution().toString()  # each such step holds a process per task
    left = without_ids(docs, labels.where("label = 1"))
    assert {r.text for r in left.collect()} == {"0 0", "1 1", "2 0", "2 1", "3 0", "3 1", "none"}


def test_an_id_filter_stays_on_its_side_of_a_join(spark):
    rows = spark.range(10).withColumnRenamed("id", "a")
    made = rows.mapInArrow(lambda batches: batches, "a long").repartition("a").dropDuplicates(["a"])
    joined = made.join(rows.where(holds_id(id_filter(rows.where("a > 6")))("a")), "a")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.a for r in joined.collect()) == [7, 8, 9]


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ü", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "b", None), (4, "c", ""), (5, "d", "x" * 3_000_000),
            (6, "e", "\x1f\x8b\x08 not a member")]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/warc")
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(read_archives(spark, files, split_bytes=100)).collect()}
    latest = {html or "": page for page, _, html in rows}
    for page, _, html in rows:
        payload, response = (html or "").encode(), latest[html or ""]
        assert got[page] == (len(payload), payload_digest(payload), "response" if response == page else "revisit",
                             None if response == page else response)


def test_token_ids_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        stored = file.read()
    known = tokenizers.Tokenizer.from_str(stored)
    known.no_truncation()
    known.no_padding()
    texts = ["", "Hello  world\n\n", "łódź 北京 🎉", "a" * 5_000, "it's 12345 <|endoftext|> x", " \t mixed\r\n", "a\x1cb \x1c c\x85 d\xa0e", "don't  'll"]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in round_trip(docs, stored).collect()}
    lengths = {r.doc_id: r.length for r in token_lengths(docs, stored).collect()}
    assert lengths == {i: r.n_tokens for i, r in got.items()}
    for i, text in [*enumerate(texts), (99, "")]:
        ids = known.encode(text, add_special_tokens=False).ids
        decoded = known.decode(ids, skip_special_tokens=False)
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_toxic_texts_that_were_not_learned_from(spark):
    # Invented words stand for insults here.
    rng = random.Random(7)
    plain = [" ".join(rng.choice(["garden", "river", "market", "letter", "window"]) for _ in range(30)) for _ in range(200)]
    rows = [(i, t + " grubzak" * (i % 4 == 0), int(i % 4 == 0)) for i, t in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.select("doc_id", "text").union(spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string"))
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, table.where("doc_id < 150").select("doc_id", "toxic")).collect()}
    assert got == {i: toxic for i, _, toxic in rows} | {900: 0, 901: 0}
    nothing = score_toxicity(docs, table.where("false").select("doc_id", "toxic"))
    assert {r.score for r in nothing.select("score").distinct().collect()} == {0.0}


def test_new_forms_of_toxic_words_count_and_lookalikes_do_not(spark):
    # Invented words stand for insults here; "grubby" only begins like them.
    rng = random.Random(9)
    plain = [" ".join(rng.choice(["garden", "river", "market", "letter", "window", "grubby"]) for _ in range(30)) for _ in range(240)]
    forms = ["grubzak" + end for end in ("en", "or", "il", "um", "ast")]
    rows = [(i, f"{t} {rng.choice(forms)}, {rng.choice(forms).upper()}!" if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = [(1000, plain[1] + " grubzakett grubzakolo", "x"), (1000, plain[1] + " grubzakett grubzakolo", "x"),
           (None, plain[2], "x"), (1001, "grubby " * 50_000, None)]
    docs = table.select("doc_id", "text", F.lit("x").alias("label")) \
        .union(spark.createDataFrame(new, "doc_id long, text string, label string"))
    got = score_toxicity(docs, table.select("doc_id", "toxic")).collect()
    assert len(got) == len(rows) + len(new)
    assert [r.predicted for r in got if r.doc_id == 1000] == [1, 1]
    assert [r.predicted for r in got if r.doc_id in (None, 1001)] == [0, 0]


def test_many_slightly_toxic_words_add_up(spark):
    # Invented words stand for rude ones here; each is about ten times likelier in toxic texts.
    rng = random.Random(12)
    rows = []
    for i in range(400):
        toxic = int(i % 4 == 0)
        rude = [f"{c}rudzik" for c in "bcdfghklmnps" if rng.random() < (0.5 if toxic else 0.05)]
        rows.append((i, " ".join([rng.choice(["garden", "river", "market", "letter", "window"]) for _ in range(30)] + rude), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.predicted for r in score_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic")).collect()}
    assert sum(got[i] == toxic for i, _, toxic in rows[300:]) >= 95


def test_quality_rejects_what_trusted_texts_never_look_like(spark):
    rng = random.Random(8)
    words = ["garden", "river", "market", "letter", "window", "under", "the", "old"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(80)), "en") for i in range(200)]
    odd = [(500, "}{#@<>%^&*" * 60, "en"), (501, None, None), (502, "", "xx")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 150").select("doc_id")
    kept = {r.doc_id: r.kept for r in score_quality(docs, trusted).collect()}
    assert not kept[500] and kept[501] and kept[502]
    assert sum(kept[i] for i in range(150, 200)) >= 45
    assert score_quality(docs, trusted.where("false")).where("not kept").select(F.count(F.lit(1))).first()[0] == 0
