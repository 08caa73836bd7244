"""A bounded filter for ids, to leave most rows out before a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, however many ids there are.
BITS = 1 << 26


def id_filter(ids: DataFrame) -> Broadcast:
    """A bit map of the longs in the only column of ``ids``. It may let others through, so an exact join must follow."""
    value = F.col(ids.columns[0])
    place = F.pmod(value, F.lit(BITS)).cast("int")
    words = ids.groupBy(F.floor(place / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(`{ids.columns[0]}`, {BITS}), 64) as int))")).alias("bits"))
    table = words.toArrow()  # at most a row per 64 bits
    found = np.zeros(BITS // 64, np.int64)
    found[table["word"].to_numpy()] = table["bits"].to_numpy()
    return ids.sparkSession.sparkContext.broadcast(found)


def passes(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each long may be among the ids."""
    place = values % BITS
    return (found[place // 64] >> (place % 64)) & 1 == 1


def holds_id(found: Broadcast):
    """A column function for a filter of :func:`id_filter`: whether a long may be among the ids. Only that column goes to Python, not the texts beside it.

    Spark copies a deterministic condition on a join's key to the other side,
    where it would run beside the Python step that makes those rows. Each task
    would then hold two processes, so the function is declared otherwise.
    """

    @F.pandas_udf("boolean")
    def holds(values: pd.Series) -> pd.Series:
        return pd.Series(passes(found.value, values.fillna(0).to_numpy(np.int64)) & values.notna().to_numpy())

    return holds.asNondeterministic()


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose long ``column`` may be among ``ids``, and the others, which certainly aren't; null isn't."""
    among = holds_id(id_filter(ids))(F.col(column).cast("long"))
    return rows.where(among), rows.where(~among)


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose doc_id isn't in ``ids(doc_id)``; few others than those to be dropped are shuffled."""
    ids = ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").checkpoint()
    maybe, rest = split_by_ids(rows, "doc_id", ids)
    return maybe.join(ids, "doc_id", "left_anti").select(rows.columns).unionByName(rest)


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, text)`` of the rows of ``docs(doc_id, text)`` that ``labels(doc_id, label)`` names; labels are 0 or 1.

    Bit maps of the ids with each label, and of those without any, settle most
    rows where they lie. Only texts whose id shares its bit with an id of
    another label go through a join. The bit maps are a broadcast table, so
    that no more Python processes run beside those that read the texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "label")
    known = docs.select("doc_id").distinct().join(labels, "doc_id", "left").checkpoint()
    kinds, word = {"ordinary": 0, "marked": 1, "unnamed": None}, F.expr(f"pmod(doc_id, {BITS}) div 64")
    bit = F.expr("shiftleft(1L, cast(pmod(doc_id, 64) as int))")
    maps = known.groupBy(word.alias("word")).agg(
        *[F.coalesce(F.bit_or(F.when(F.col("label").eqNullSafe(F.lit(kind)), bit)), F.lit(0)).alias(name) for name, kind in kinds.items()])
    marked = docs.withColumn("word", word).join(F.broadcast(maps), "word") \
        .select("doc_id", "text", *[F.when(F.col(name).bitwiseAND(bit) != 0, 1).otherwise(0).alias(name) for name in kinds])  # BITS / 64 rows at most
    several = F.col("ordinary") + F.col("marked") + F.col("unnamed") > 1
    sure = marked.where(~several & (F.col("unnamed") == 0)).select(F.col("marked").alias("label"), "text")
    return sure.unionByName(marked.where(several).select("doc_id", "text").join(labels, "doc_id").select("label", "text"))
