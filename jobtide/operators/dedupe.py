"""Keep-first and keep-latest deduplication without windows over whole groups.

Both are single aggregations: ``min_by``/``max_by`` over a struct keep one
row per key, combine map-side before the shuffle and never gather a group's
rows in one place, so a hot key costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    The order columns should form a total order within a key (for example page
    and card position); ties then cannot make the result depend on partitioning.
    """
    cols = columns if columns is not None else [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(payload, ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def last_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    cols = columns if columns is not None else [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
