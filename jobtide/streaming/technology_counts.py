"""Running daily counts of offers requiring each technology, from the enriched stream.

Event time is the snapshot day. A day's rows may arrive up to two days after
later days, and the same offer row may arrive twice in different batches.
The stream deduplicates ``(offer_id, day)`` and counts per one-day window
under a three-day watermark, appending each day once it is final. Days still
inside the lateness bound when the input ends are not final yet; readers
get them from :func:`open_day_counts`, computed in batch from the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.plans.reports import tech_set
from jobtide.schemas import ENRICHED

# A day more than the lateness itself: rows that equal the watermark count as late.
LATENESS = "3 days"


def _offer_days(rows: DataFrame) -> DataFrame:
    return rows.select("offer_id", "scrap_date", "technologies_required") \
        .withColumn("event_time", F.col("scrap_date").cast("timestamp"))


def technology_day_counts(rows: DataFrame) -> DataFrame:
    """Batch form: ``(scrap_date, technology, n_offers)`` with distinct offers per day."""
    one = _offer_days(rows).dropDuplicates(["offer_id", "scrap_date"])
    per = one.select("scrap_date", "offer_id", F.explode(tech_set(F.col("technologies_required"))).alias("technology"))
    return per.groupBy("scrap_date", "technology").agg(F.countDistinct("offer_id").alias("n_offers"))


def start_technology_counts(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Run the windowed count over everything landed so far, appending final days to ``sink_dir``."""
    reader = spark.readStream.schema(ENRICHED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = _offer_days(reader.parquet(landing_dir)).withWatermark("event_time", LATENESS)
    unique = stream.dropDuplicates(["offer_id", "event_time"])
    tagged = unique.select("event_time", F.explode(tech_set(F.col("technologies_required"))).alias("technology"))
    counts = tagged.groupBy(F.window("event_time", "1 day"), "technology").agg(F.count(F.lit(1)).alias("n_offers"))
    out = counts.select(F.col("window.start").cast("date").alias("scrap_date"), "technology", "n_offers")
    query = (
        out.writeStream.outputMode("append").format("parquet")
        .option("path", sink_dir).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def open_day_counts(spark: SparkSession, landing_dir: str, sink_dir: str) -> DataFrame:
    """Final days from the stream's sink plus, in batch, the days it has not finalised yet."""
    final = spark.read.schema("scrap_date date, technology string, n_offers bigint").parquet(sink_dir)
    done = final.select("scrap_date").distinct()
    rows = spark.read.schema(ENRICHED).parquet(landing_dir)
    pending = rows.join(done, "scrap_date", "left_anti")
    return final.unionByName(technology_day_counts(pending))
