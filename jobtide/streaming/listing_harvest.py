"""Harvest listing pages as they arrive, with the daily batch harvest's result.

Pages of one crawl may arrive in any order and across micro-batches. Each
micro-batch only parses its pages and stores them (cards, not HTML) under
``work_dir``. A crawl is complete when its end page (fetched, no complete
card) and every page before it have arrived, and a day is ready when all its
crawls are complete or a later day has arrived. Once all landed pages are
stored, the ready days with new pages are harvested together, so a day is
written once per run however many files its pages came in. They are written
as raw day snapshots with dynamic overwrite, so a run that is repeated or a
late page rewrites a day rather than duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.extract import BOARD_BASE_URL, listing_page_cards
from jobtide.operators.ranking import checkpoint_dir
from jobtide.plans.harvest import MAX_PAGES, harvest_crawled, mark_crawl_ends
from jobtide.schemas import LISTING_PAGES, RAW
from jobtide.sources.stages import conform, folder_exists, read_stage_days, write_stage


def start_listing_harvest(spark: SparkSession, landing_dir: str, raw_dir: str, work_dir: str, checkpoint: str,
                          base_url: str = BOARD_BASE_URL, max_pages: int | None = MAX_PAGES,
                          max_files_per_trigger: int | None = None) -> None:
    """Process every listing page landed so far and write the raw days that became ready."""
    reader = spark.readStream.schema(LISTING_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    pages = reader.parquet(landing_dir)
    work = work_dir.rstrip("/")

    def store_batch(batch: DataFrame, epoch_id: int) -> None:
        # A micro-batch may be a single file, which one task would parse alone.
        spread = batch.repartition(spark.sparkContext.defaultParallelism)
        listing_page_cards(spread, base_url).write.mode("overwrite").parquet(f"{work}/pages/batch={epoch_id}")

    query = (
        pages.writeStream.foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if folder_exists(spark, f"{work}/pages"):
        _write_ready_days(spark, raw_dir, work, max_pages)


def _stored_pages(spark: SparkSession, work: str) -> DataFrame:
    """Parsed pages of all micro-batches, with the number of each in ``batch``."""
    return spark.read.option("basePath", f"{work}/pages").parquet(f"{work}/pages")


def _write_ready_days(spark: SparkSession, raw_dir: str, work: str, max_pages: int | None) -> None:
    """Harvest the days that are ready and have pages that their raw snapshot lacks."""
    checkpoint_dir(spark)
    stored = _stored_pages(spark, work)
    last_day, last_batch = stored.agg(F.max("scrap_date"), F.max("batch")).first()
    if last_day is None:
        return
    crawled = mark_crawl_ends(stored.join(_done_days(spark, work), "scrap_date", "left_anti").drop("batch"), max_pages)
    crawls = crawled.groupBy("scrap_date", "listing_url").agg(
        F.min("end_page").alias("end_page"),
        F.count_distinct(F.when(F.col("page_no") < F.col("end_page"), F.col("page_no"))).alias("before"))
    complete = F.col("end_page").isNotNull() & (F.col("before") == F.col("end_page") - 1)
    days = crawls.groupBy("scrap_date").agg(F.min(complete.cast("int")).alias("all_complete"))
    ready = days.where((F.col("all_complete") == 1) | (F.col("scrap_date") < F.lit(last_day))).select("scrap_date").checkpoint()
    if ready.isEmpty():
        return
    write_stage(harvest_crawled(crawled.join(ready, "scrap_date", "left_semi")), raw_dir)
    ready.coalesce(1).write.mode("append").parquet(f"{work}/done/batch={last_batch}")


def _done_days(spark: SparkSession, work: str) -> DataFrame:
    """Days whose raw snapshot holds all their stored pages."""
    if not folder_exists(spark, f"{work}/done"):
        return spark.createDataFrame([], "scrap_date date")
    done = spark.read.parquet(f"{work}/done").groupBy("scrap_date").agg(F.max("batch").alias("written"))
    latest = _stored_pages(spark, work).groupBy("scrap_date").agg(F.max("batch").alias("latest"))
    return done.join(latest, "scrap_date").where("written >= latest").select("scrap_date")


def read_harvest(spark: SparkSession, raw_dir: str, work_dir: str, max_pages: int | None = MAX_PAGES) -> DataFrame:
    """Raw rows of all days so far: those written, and those still open harvested from their stored pages."""
    work = work_dir.rstrip("/")
    done = _done_days(spark, work)
    pending = _stored_pages(spark, work).drop("batch").join(done, "scrap_date", "left_anti")
    pending = conform(harvest_crawled(mark_crawl_ends(pending, max_pages)), RAW)
    if done.isEmpty():
        return pending
    return read_stage_days(spark, raw_dir, RAW).join(done, "scrap_date", "left_semi").select(pending.columns).unionByName(pending)
