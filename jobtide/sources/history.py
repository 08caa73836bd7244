"""The history table: a Parquet catalog table partitioned by ``scrap_date``.

Loads replace exactly the days a batch carries (dynamic partition overwrite,
one distributed write for any number of days) and leave every other
partition as it was, so reloading a day is idempotent and a backfill of many
days is one job. The table's own schema prevails: a batch is matched to it by
name, extra columns are ignored and missing ones become typed NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.schemas import CURATED
from jobtide.sources.stages import conform

PARTITION_COLUMN = "scrap_date"


class NotPartitionedError(RuntimeError):
    """The history table exists but is not partitioned by ``scrap_date``."""


def _namespace(name: str) -> str | None:
    parts = name.split(".")
    return parts[-2] if len(parts) >= 2 else None


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"].strip() == "Location":
            return r["data_type"].strip()
    raise RuntimeError(f"no location for {name}")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def is_partitioned_by_scrap_date(spark: SparkSession, name: str) -> bool:
    return partition_columns(spark, name) == [PARTITION_COLUMN]


def create_history(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace and an empty history table partitioned by ``scrap_date`` if absent."""
    ns = _namespace(name)
    if ns:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    if spark.catalog.tableExists(name):
        return
    empty = spark.createDataFrame([], CURATED)
    writer = empty.write.format("parquet").partitionBy(PARTITION_COLUMN)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def load_days(spark: SparkSession, batch: DataFrame, name: str, location: str | None = None,
              days: list | None = None, summarize: bool = True) -> dict:
    """Load curated rows into the history table, replacing exactly the days they carry.

    ``days`` lists the days being loaded; rows stamped with any other day are
    rejected (left out). A day without rows keeps its old partition. An absent
    table is created partitioned by ``scrap_date`` (at ``location`` when
    given); an existing table partitioned otherwise raises
    :class:`NotPartitionedError` before anything is written. Returns the
    table's row count and last modification time after the load (a footer and
    file-listing scan), or an empty dict when ``summarize`` is off.
    """
    create_history(spark, name, location)
    if not is_partitioned_by_scrap_date(spark, name):
        raise NotPartitionedError(f"{name} is not partitioned by {PARTITION_COLUMN}")
    target = spark.table(name)
    rows = conform(batch, target.schema)
    if days is not None:
        wanted = [F.lit(str(d)).cast("date") for d in days]
        rows = rows.where(F.col(PARTITION_COLUMN).isin(*wanted))
    path = table_location(spark, name)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return summary_row(spark, name) if summarize else {}


def load_summary(spark: SparkSession, name: str) -> DataFrame:
    """Row count, partition count and last data-file modification time of the table."""
    t = spark.table(name)
    return t.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(PARTITION_COLUMN).alias("n_partitions"),
        F.max(F.col("_metadata.file_modification_time")).alias("last_modified"),
    )


def summary_row(spark: SparkSession, name: str) -> dict:
    row = load_summary(spark, name).first()
    return {"n_rows": row["n_rows"], "n_partitions": row["n_partitions"], "last_modified": row["last_modified"]}


#: Property of a staging table that holds a complete, counted copy: where the original table lies.
COPIED_FROM = "jobtide.copied_from"


def _copy_to_staging(spark: SparkSession, name: str, staging: str) -> None:
    """Copy an unpartitioned table into a partitioned one, and mark the copy once its rows are counted."""
    location = table_location(spark, name)
    spark.table(name).write.mode("overwrite").format("parquet").partitionBy(PARTITION_COLUMN).saveAsTable(staging)
    n_original, n_copy = spark.table(name).count(), spark.table(staging).count()
    if n_original != n_copy:
        spark.sql(f"DROP TABLE {staging}")
        raise RuntimeError(f"copy of {name} has {n_copy} rows, original {n_original}; nothing changed")
    spark.sql(f"ALTER TABLE {staging} SET TBLPROPERTIES ('{COPIED_FROM}' = '{location}')")


def _rebuild_from_staging(spark: SparkSession, name: str, staging: str, location: str) -> None:
    """Recreate the table under its own name and place from the staging copy."""
    spark.table(staging).write.mode("overwrite").format("parquet") \
        .partitionBy(PARTITION_COLUMN).option("path", location).saveAsTable(name)


def _drop_staging(spark: SparkSession, name: str, staging: str) -> None:
    """Drop the staging copy, if the rebuilt table has as many rows."""
    if spark.table(name).count() != spark.table(staging).count():
        raise RuntimeError(f"{name} does not match its staging copy {staging}; both are kept")
    spark.sql(f"DROP TABLE {staging}")


def migrate_to_partitioned(spark: SparkSession, name: str) -> None:
    """Rebuild an unpartitioned history table under the same name, partitioned by ``scrap_date``.

    The rows are copied into a partitioned staging table and counted; on a
    mismatch the original is untouched and the call fails. Otherwise the
    original is dropped, recreated partitioned from the staging copy at its
    old location, and the staging table is dropped last. At any time either
    the original or a complete copy exists, and the copy is marked as such. So
    a run that stopped at any step is finished by calling this again.
    """
    staging = f"{name}__staging"
    if spark.catalog.tableExists(name) and not is_partitioned_by_scrap_date(spark, name):
        _copy_to_staging(spark, name, staging)
        spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(staging):
        if spark.catalog.tableExists(name):
            return
        raise RuntimeError(f"there is no table {name}")
    location = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {staging}").collect()}.get(COPIED_FROM)
    if location is None:
        raise RuntimeError(f"{staging} is no complete copy of {name}")
    if not spark.catalog.tableExists(name):
        _rebuild_from_staging(spark, name, staging, location)
    _drop_staging(spark, name, staging)
