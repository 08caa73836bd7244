"""Reading and writing the dated stage files (raw, enriched, curated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet`` (file or directory)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in whatever store it names; errors of the store are raised."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match a batch to a schema by name: cast present columns, NULL for absent ones.

    Extra input columns are dropped. A column that a writer stored with a
    placeholder type (for example an all-NULL column) is replaced by a typed NULL
    when it cannot be cast.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(present[f.name], T.NullType) or not _castable(present[f.name], f.dataType):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    if isinstance(dst, T.ArrayType):
        return isinstance(src, T.ArrayType)
    if isinstance(src, (T.ArrayType, T.MapType, T.StructType)):
        return False
    return True


def read_stage(spark: SparkSession, stage_dir: str, day, schema: T.StructType | None = None) -> DataFrame:
    """Read one day's snapshot of a stage stored as ``<stage_dir>/day=<day>``.

    The day's files are read as they are and then conformed to ``schema`` so that
    files written with placeholder types still load.
    """
    path = f"{stage_dir.rstrip('/')}/day={day}"
    df = spark.read.parquet(path).withColumn("scrap_date", F.lit(str(day)).cast("date"))
    return conform(df, schema) if schema is not None else df


def write_stage(df: DataFrame, stage_dir: str, compression: str = "snappy") -> None:
    """Replace the day directories present in ``df`` and leave the other days alone.

    The stage is laid out as ``day=<date>`` directories; dynamic partition
    overwrite replaces exactly the days the batch carries in one distributed
    write. ``scrap_date`` is also kept inside the files so a day directory is
    self-describing when copied elsewhere.
    """
    (
        df.withColumn("day", F.col("scrap_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy("day")
        .parquet(stage_dir)
    )


def write_stage_day(df: DataFrame, stage_dir: str, day, schema: T.StructType,
                    compression: str = "snappy") -> None:
    """Replace one day directory, writing an empty typed snapshot when ``df`` has no rows."""
    path = f"{stage_dir.rstrip('/')}/day={day}"
    conform(df, schema).write.mode("overwrite").option("compression", compression).parquet(path)


def read_stage_days(spark: SparkSession, stage_dir: str, schema: T.StructType) -> DataFrame:
    """All day directories of a stage written by :func:`write_stage`."""
    df = spark.read.option("basePath", stage_dir).parquet(stage_dir)
    return conform(df.drop("day"), schema)
