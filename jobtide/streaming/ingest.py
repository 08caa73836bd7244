"""Continuous ingest: enriched day files -> curated history, as they arrive.

The enriched stage is read as a file stream with a declared schema. Each
micro-batch records which of its files hold which day. The files of the days
that it touches, those of earlier batches included, are then read in full,
curated and loaded with a dynamic-overwrite write; no other landed file is
opened. A day split across batches is therefore always loaded whole, and
replaying a batch after a restart rewrites the same record and the same
partitions. Progress lives in the stream checkpoint.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.plans.curate import curate_offers
from jobtide.schemas import ENRICHED, ENRICHED_COLUMNS
from jobtide.sources import history as hist
from jobtide.sources.stages import write_stage


def ingest_arrivals(spark: SparkSession, landing_dir: str, history_table: str, checkpoint: str,
                    curated_dir: str | None = None, history_location: str | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every enriched file available in ``landing_dir`` and stop.

    Uses ``trigger(availableNow=True)``: whatever has landed is processed in
    one or more micro-batches, then the query ends; rerunning resumes from
    ``checkpoint``. The record of files and days lies beside it, in
    ``<checkpoint>_files``; both belong together.
    """
    record = f"{checkpoint.rstrip('/')}_files"
    reader = spark.readStream.schema(ENRICHED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    arrivals = reader.parquet(landing_dir)

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.where("scrap_date is not null").distinct().write.mode("overwrite").parquet(f"{record}/batch={epoch_id}")
        # The distinct days of one micro-batch: a handful of dates.
        days = [r[0] for r in spark.read.parquet(f"{record}/batch={epoch_id}").select("scrap_date").distinct().collect()]
        if not days:
            return
        touched = F.col("scrap_date").isin(*[F.lit(d) for d in days])
        files = spark.read.parquet(record).where(touched & (F.col("batch") <= epoch_id)).select("file").distinct().collect()
        whole_days = spark.read.schema(ENRICHED).parquet(*[unquote(r[0]) for r in files]).where(touched)
        curated = curate_offers(whole_days.select(*ENRICHED_COLUMNS))
        if curated_dir is not None:
            write_stage(curated, curated_dir)
            curated = spark.read.parquet(curated_dir).where(F.col("day").isin(*[F.lit(d) for d in days])).drop("day")
        hist.load_days(spark, curated, history_table, history_location, days=days, summarize=False)

    query = (
        arrivals.select("scrap_date", F.col("_metadata.file_path").alias("file")).writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
