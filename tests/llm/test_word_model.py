"""Word-pair model: equals plain-Python Kneser-Ney, and tells ordered words from shuffled ones."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_low_quality
from jobtide.llm import word_model
from jobtide.llm.quality import score_quality
from jobtide.operators.ranking import checkpoint_and_clean


def _discount(counts: Counter):
    n = [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
    if not all(n):
        return lambda c: (0, 0.5, 0.75, 0.75)[min(c, 3)]
    share = n[0] / (n[0] + 2 * n[1])
    take = [0, *[min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3)]]
    return lambda c: take[min(c, 3)]


def _plain_totals(learned: list[str], texts: list[str | None]) -> list[float]:
    def pairs(text):
        words = (text or "").split()
        return list(zip([None, *words], [*words, None])) if words else []

    seen = Counter(pair for text in learned for pair in pairs(text))
    before, total, held = Counter(word for _, word in seen), Counter(), Counter()
    off, shorter_off = _discount(seen), _discount(before)
    for (first, _), n in seen.items():
        total[first] += n
        held[first] += off(n)
    spare = sum(map(shorter_off, before.values())) / (len(before) + 1)

    def loss(pair):
        shorter = (before[pair[1]] - shorter_off(before[pair[1]]) + spare) / len(seen)
        n = seen[pair]
        return -math.log((n - off(n) + held[pair[0]] * shorter) / total[pair[0]] if total[pair[0]] else shorter)

    return [sum(map(loss, pairs(text))) for text in texts]


@pytest.mark.parametrize("shard", [24_000_000, 3_000])
def test_scores_equal_plain_kneser_ney(spark, monkeypatch, shard):
    monkeypatch.setattr(word_model, "SHARD", shard)
    rng = random.Random(5)
    words = [f"word{i}" for i in range(60)] + ["Garden", "garden", "über", "."]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(1, 60))) for _ in range(150)]
    learned, texts = texts[:100], [*texts[50:], texts[60], None, "", " \n", "unknown words only", "word1 word1 word1 word1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    got = {r.doc_id: r for r in word_model.score_texts(docs, spark.createDataFrame([(t,) for t in learned], "text string")).collect()}
    assert len(got) == len(texts)
    for i, total in enumerate(_plain_totals(learned, texts)):
        assert got[i].total == pytest.approx(total, rel=1e-9)
        assert got[i].words == (len((texts[i] or "").split()) + 1 if (texts[i] or "").split() else 0)
    assert got[len(texts) - 1].repeated == 2


def test_cleaning_checkpoint_keeps_rows_but_no_shuffle_files(spark):
    def files() -> set[str]:
        return set(spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")) - {""}

    rows = spark.range(1000).selectExpr("id % 7 as key", "encode(string(id), 'utf-8') as value", "array(id, null) as list").repartition(3, "key")
    before = files()
    kept = checkpoint_and_clean(rows)
    assert files() <= before
    assert kept.schema == rows.schema and sorted(map(str, kept.collect())) == sorted(map(str, rows.collect()))


def test_quality_rejects_known_words_in_disorder_and_endless_repeats(spark):
    rng = random.Random(9)
    phrases = ["the old garden lies by the river", "a letter came from the market", "she opened one window after dinner",
               "they walked under tall trees", "nobody knew where his brother lived"]
    rows = [(i, " ".join(rng.choices(phrases, k=20)), "en") for i in range(300)]
    mixed = [w for phrase in phrases for w in phrase.split()] * 4
    rows += [(i, " ".join(rng.sample(mixed, len(mixed))), "en") for i in range(300, 310)] + [(310, "the old garden " * 60, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = score_quality(docs, docs.where("doc_id < 200").select("doc_id")).where("kept")
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & set(range(300, 311)) and len(ids & set(range(200, 300))) >= 90
    assert kept.where(F.col("perplexity").isNull()).isEmpty()


def test_pipeline_drops_known_words_in_disorder(spark, tmp_path):
    rng = random.Random(4)
    phrases = ["the old garden lies by the river", "a letter came from the market", "she opened one window after dinner"]
    mixed = [w for phrase in phrases for w in phrase.split()] * 6
    rows = [(i, " ".join(rng.choices(phrases, k=20)), "en") for i in range(200)]
    rows += [(i, " ".join(rng.sample(mixed, len(mixed))), "en") for i in range(200, 205)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.where("doc_id < 150").selectExpr("doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    left = {r.doc_id for r in drop_low_quality(spark, docs, str(tmp_path)).collect()}
    assert not left & set(range(200, 205)) and len(left) >= 190
