"""Exact quantiles and global ranks that scale past one task per group.

Spark's ``percentile`` keeps every distinct value of a group in one in-memory
map, and a window without ``partitionBy`` sorts the whole input in one task.
These helpers avoid both: quantiles and global ranks sort by range (so a hot
group spreads over many tasks), fix the partitions with a reliable
checkpoint, and add per-partition offsets.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float], count_name: str = "n", times: str | None = None) -> DataFrame:
    """Per group: ``count_name`` and each named q-quantile of ``value_col``.

    The q-quantile is the sorted values' element at position (n - 1) * q,
    interpolated linearly between neighbours. NULL values are ignored.
    ``times`` names a column that says how often each row's value occurs.

    Equal values are first counted together (map-side). The distinct
    ``(group, value)`` counts are then range-partitioned and sorted, so one
    hot group spreads over many tasks, and materialised with a reliable
    checkpoint so partition boundaries are fixed. Each group's running count
    is its count inside the partition plus the counts of the same group in
    earlier partitions; only rows holding a wanted position reach the final
    per-group aggregation.
    """
    checkpoint_dir(df.sparkSession)
    vals = df.where(F.col(value_col).isNotNull())
    counts = vals.groupBy(*group_cols, value_col).agg(
        (F.sum(times) if times else F.count(F.lit(1))).alias("_c"))
    ordered = counts.orderBy(*group_cols, value_col).withColumn("_pid", F.spark_partition_id()) \
        .checkpoint(eager=True)
    # Rows of one group inside one range partition: bounded by the partition size.
    local = Window.partitionBy("_pid", *group_cols).orderBy(value_col) \
        .rowsBetween(Window.unboundedPreceding, 0)
    chunks = ordered.groupBy("_pid", *group_cols).agg(F.sum("_c").alias("_chunk"))
    # One row per (partition, group) chunk: prefix sums of a group's earlier chunks.
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = chunks.select(
        "_pid", *group_cols,
        F.coalesce(F.sum("_chunk").over(before), F.lit(0)).alias("_offset"),
        F.sum("_chunk").over(whole).alias("_n"),
    )
    offsets = offsets.select("_offset", "_n", F.struct("_pid", *group_cols).alias("_chunk"))
    placed = ordered.withColumn("_local", F.sum("_c").over(local)) \
        .join(offsets, F.struct("_pid", *group_cols).eqNullSafe(F.col("_chunk")))
    placed = placed.withColumn("_hi", F.col("_offset") + F.col("_local")) \
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
    targets = []
    for name, q in probs.items():
        pos = (F.col("_n") - 1) * F.lit(q)
        targets.append((name, F.floor(pos), F.ceil(pos), pos - F.floor(pos)))

    def holds(i):
        return (F.col("_lo") <= i) & (i < F.col("_hi"))

    wanted = None
    for _, lo_i, hi_i, _ in targets:
        cond = holds(lo_i) | holds(hi_i)
        wanted = cond if wanted is None else wanted | cond
    aggs = [F.max("_n").alias(count_name)]
    for name, lo_i, hi_i, frac in targets:
        aggs += [
            F.max(F.when(holds(lo_i), F.col(value_col))).alias(f"_{name}_lo"),
            F.max(F.when(holds(hi_i), F.col(value_col))).alias(f"_{name}_hi"),
            F.max(frac).alias(f"_{name}_f"),
        ]
    out = placed.where(wanted).groupBy(*group_cols).agg(*aggs)
    return out.select(
        *group_cols,
        F.col(count_name),
        *[
            (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).alias(n)
            for n in probs
        ],
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session: ``spark.checkpoint.dir``.

    A session that names none gets a folder under its warehouse directory,
    unless that is a local path on a cluster, where the executors' files
    would be out of reach of each other.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not re.match(r"local(\[|$)", sc.master) and re.match(r"(file:)?/", warehouse):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        conf = f"{warehouse.rstrip('/')}/_checkpoints/{sc.applicationId}"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def checkpoint_and_clean(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` that also deletes the shuffle files it took, which else stay until the driver collects its garbage."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    rows = df._jdf.toJavaRDD()
    kept = DataFrame(spark._jsparkSession.createDataFrame(rows, df._jdf.schema()), spark).checkpoint()
    rows.rdd().cleanShuffleDependencies(True)
    return kept


#: Folders that this process has named and may delete again.
_named: set[str] = set()


def scratch_folder(spark: SparkSession, label: str = "work") -> str:
    """A new folder under the shared checkpoint folder for one run's intermediate tables."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/jobtide-{label}-{uuid.uuid4().hex[:12]}"
    _named.add(folder)
    return folder


def discard_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`scratch_folder` has named in this process, once nothing reads it any more."""
    if folder not in _named:
        raise ValueError(f"not a scratch folder of this run: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _named.discard(folder)


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Attach 1-based positions in a total ``order`` without a single-task window.

    The input is range-partitioned and sorted, materialised with a reliable
    checkpoint (so partition contents are fixed), and each row's position is
    its partition's offset plus its index inside the partition. The only
    driver-side data is one count per partition.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    within = F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = ordered.withColumn("_idx", within)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted input: bounded by the partition count.
    joined = numbered.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("int")).drop(
        "_pid", "_idx", "_offset"
    )
