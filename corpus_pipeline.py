"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.bpe import tokenizer_definition
from jobtide.llm.line_dedup import drop_repeated_lines
from jobtide.llm.members import without_ids
from jobtide.llm.ngram_join import near_duplicates
from jobtide.llm.packing import pack_texts
from jobtide.llm.quality import score_quality
from jobtide.llm.toxicity import score_toxicity
from jobtide.operators.ranking import discard_folder, scratch_folder
from jobtide.sources.stages import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    scores = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return without_ids(docs, scores.where("predicted = 1"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is within the range of trusted ones."""
    scores = score_quality(docs, read_table(spark, sf_dir, "labels").where("quality = 1"))
    return without_ids(docs, scores.where("not kept"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that had nothing else are left out."""
    left = drop_repeated_lines(docs).where(r"removed_lines = 0 or text rlike '\\S'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates(docs, words=5, percent=80)
    return without_ids(docs, groups.where("doc_id != component_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold every document left, measured in tokens."""
    return pack_texts(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            discard_folder(spark, before)
        before = folder
    return docs
