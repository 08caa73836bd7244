"""Exact deduplication by naming blocks, without comparing texts pair by pair or trusting a hash.

Every normalised text is cut into blocks of equal size. Equal blocks, and only
those, get the same integer name. Adjacent names are then paired and each
distinct pair named in turn, until one name is left for the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.ranking import checkpoint_dir

BLOCK_BYTES = 16_384
BUCKETS = 4_096


def _number(keys: DataFrame, cols: list[str]) -> DataFrame:
    """Give each distinct row an integer: its place in the sorted order of its bucket, and the bucket."""
    bucket = F.pmod(F.hash(*cols), F.lit(BUCKETS))
    place = F.row_number().over(Window.partitionBy(bucket).orderBy(*cols))
    return keys.withColumn("name", place.cast("long") * BUCKETS + bucket)


def exact_duplicates(docs: DataFrame, hash_block: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row for every row of ``docs(doc_id, text)``.

    Texts are equal if they are identical once each run of ASCII white space
    has become one space; null counts as empty. Of equal texts the one with
    the smallest doc_id stays; if several rows have that id, one of them
    does, and rows without an id stay only among themselves. ``hash_block``
    only decides which task compares a block.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select("doc_id", text.alias("text"))
    last = F.greatest(F.expr(f"(octet_length(text) - 1) div {BLOCK_BYTES}"), F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), last),
                         lambda i: F.substring(F.col("text").cast("binary"), (i * BLOCK_BYTES + 1).cast("int"), F.lit(BLOCK_BYTES)))

    # The only shuffle of texts: distinct blocks meet under their hash.
    variants = texts.select(F.explode(blocks).alias("block")) \
        .groupBy(hash_block(F.col("block")).alias("hash")).agg(F.collect_set("block").alias("variants"))
    alone = F.array(F.lit(None).cast("binary"))
    names = _number(variants.select("hash", F.explode(F.when(F.size("variants") == 1, alone).otherwise(F.col("variants")))
                                    .alias("block")), ["hash", "block"]).checkpoint()
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.unhex(F.sha2("text", 256)).alias("sha"),
                        F.transform(blocks, lambda b: hash_block(b)).alias("hashes"), blocks.alias("blocks"))
    clashes = names.where("block is not null")
    if clashes.isEmpty():
        rows = rows.drop("blocks").checkpoint()
        parts = rows.select("row", F.size("hashes").alias("left"), F.posexplode("hashes").alias("at", "hash"))
        named = parts.join(names.select("hash", "name"), "hash")
    else:  # different blocks under one hash: tell them apart by their bytes
        rows = rows.checkpoint()
        parts = rows.select("row", F.size("hashes").alias("left"),
                            F.posexplode(F.arrays_zip("hashes", "blocks")).alias("at", "part")) \
            .select("row", "left", "at", F.col("part.hashes").alias("hash"), F.col("part.blocks").alias("block"))
        whole = parts.join(names.where("block is null").select("hash", "name"), "hash").drop("block")
        named = whole.unionByName(parts.join(clashes, ["hash", "block"]).drop("block"))
    named = named.select("row", "left", "at", "name", F.lit(0).alias("level")).checkpoint()

    done, level = named.where("left = 1"), 0
    while not (named := named.where("left > 1")).isEmpty():
        level += 1
        pairs = named.groupBy("row", "left", F.expr("at div 2").cast("int").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
        numbered = _number(pairs.select("first", "second").distinct(), ["first", "second"])
        named = pairs.join(numbered, ["first", "second"]).select(
            "row", F.expr("int((left + 1) div 2)").alias("left"), "at", "name", F.lit(level).alias("level")).checkpoint()
        done = done.unionByName(named.where("left = 1"))

    members = rows.select("row", "doc_id", "sha").join(done.select("row", "level", "name"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    groups = members.groupBy("level", "name").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
