"""The daily run and its parts: harvest, select, enrich, curate, load.

Every stage takes one explicit ``run_date`` so a run that passes midnight
still reads and writes one day. Stage outputs are written before the next
stage reads them back, which cuts lineage between stages; the history load
is the last step, so a failing stage loads nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.extract import offer_details
from jobtide.operators.ranking import scratch_folder
from jobtide.operators.selection import (
    BATCH_CAP,
    LOOKBACK_DAYS,
    as_date,
    latest_pages,
    select_new_offers_observed,
)
from jobtide.plans.curate import curate_offers, quarantine_reasons
from jobtide.plans.harvest import crawl_pages, harvest_crawled
from jobtide.schemas import CURATED, ENRICHED, ENRICHED_COLUMNS, PAGE_FIELDS, RAW
from jobtide.sources import history as hist
from jobtide.sources.stages import read_stage, write_stage, write_stage_day


def enrich_offers(selected: DataFrame, detail_pages: DataFrame, run_date) -> DataFrame:
    """Attach each selected offer to its latest fetched page and extract the offer fields.

    Offers without a fetched page are dropped. Detail pages are first cut
    down to the selected URLs, so only pages that will be used are
    deduplicated and parsed.
    """
    return _enrich_observed(selected, detail_pages, as_date(run_date))[0]


#: Rules that replace a plan above an empty stage by nothing, and its observations with it.
EMPTY_PLAN_RULES = {
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation",
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
}


@contextmanager
def counting_empty_stages(spark: SparkSession) -> Iterator[None]:
    """While it lasts, observations of empty stages count 0 instead of disappearing from the plan."""
    before = {key: spark.conf.get(key, None) for key in EMPTY_PLAN_RULES}
    for key, rule in EMPTY_PLAN_RULES.items():
        spark.conf.set(key, f"{before[key]},{rule}" if before[key] else rule)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


FUNNEL = ["pages", "failed_pages", "cards", "complete_cards", "raw_urls", "candidates", "keyed",
          "unique_ids", "seen_ids", "new_offers", "with_page", "enriched"]


def _harvest_observed(listing_pages: DataFrame, day) -> tuple[DataFrame, list[Observation]]:
    pages = listing_pages.where(F.col("scrap_date") == F.lit(day))
    o_pages, o_raw = Observation("pages"), Observation("raw_urls")
    crawled = crawl_pages(pages).observe(
        o_pages,
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_pages"),
        F.coalesce(F.sum("n_cards"), F.lit(0)).alias("cards"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_complete"))), F.lit(0)).alias("complete_cards"),
    )
    raw = harvest_crawled(crawled).observe(o_raw, F.count(F.lit(1)).alias("raw_urls"))
    return raw, [o_pages, o_raw]


def _enrich_observed(selected: DataFrame, detail_pages: DataFrame, day) -> tuple[DataFrame, list[Observation]]:
    o_page, o_enr = Observation("with_page"), Observation("enriched")
    sel = selected.select("offer_id", "url", "date_added_raw")
    pages = latest_pages(detail_pages.join(sel.select("url"), "url", "left_semi"))
    pages = pages.observe(o_page, F.count(F.lit(1)).alias("with_page"))
    parsed = offer_details(pages, keep=["url"])
    joined = parsed.join(sel, "url")
    enriched = joined.select(*PAGE_FIELDS, "url", "date_added_raw", "offer_id", F.lit(day).alias("scrap_date"))
    return enriched.observe(o_enr, F.count(F.lit(1)).alias("enriched")), [o_page, o_enr]


def _collect(observations: list[Observation]) -> dict:
    """Metrics of the observations, whose writes ran inside :func:`counting_empty_stages`."""
    out = {}
    for o in observations:
        out.update({k: int(v or 0) for k, v in o.get.items()})
    return out


def run_counts(spark: SparkSession, listing_pages: DataFrame, detail_pages: DataFrame, raw: DataFrame,
               history: DataFrame | None, run_date, lookback: int = LOOKBACK_DAYS,
               cap: int | None = BATCH_CAP, work_dir: str | None = None) -> DataFrame:
    """Funnel counts of one day, observed on the stage writes of the run itself.

    The harvest runs on the day's listing pages; selection and enrichment run
    on the stored raw links of that day. Each stage is written once (under
    ``work_dir``, by default a new folder in the shared checkpoint folder)
    and its counts are ``Observation`` metrics of that write. The result is one
    ``(stage, n)`` row per stage, 0 for an empty stage.
    """
    day = as_date(run_date)
    work = (work_dir or scratch_folder(spark, "counts")).rstrip("/")
    with counting_empty_stages(spark):
        harvested, obs = _harvest_observed(listing_pages, day)
        harvested.write.mode("overwrite").parquet(f"{work}/raw")
        selected, more = select_new_offers_observed(raw, history, day, lookback, cap)
        obs += more
        selected.write.mode("overwrite").parquet(f"{work}/selected")
        enriched, more = _enrich_observed(spark.read.parquet(f"{work}/selected"), detail_pages, day)
        obs += more
        enriched.write.mode("overwrite").parquet(f"{work}/enriched")
        got = _collect(obs)
    return spark.createDataFrame([(k, got[k]) for k in FUNNEL], "stage string, n bigint")


def run_day(spark: SparkSession, listing_pages: DataFrame, detail_pages: DataFrame, history_table: str,
            stage_root: str, run_date, history_location: str | None = None,
            lookback: int = LOOKBACK_DAYS, cap: int | None = BATCH_CAP) -> dict:
    """One daily run end to end, loading one history partition.

    Writes the ``raw``, ``enriched`` and ``curated`` day snapshots under
    ``stage_root`` (each stage reads the previous one back from its files)
    and then replaces the ``run_date`` partition of ``history_table``. With no
    new offer an empty typed enriched snapshot is written, nothing is loaded
    and the run still succeeds; any failure before the load leaves history
    untouched. Returns the funnel counts observed on the stage writes.
    """
    day = as_date(run_date)
    root = stage_root.rstrip("/")
    with counting_empty_stages(spark):
        raw, obs = _harvest_observed(listing_pages, day)
        write_stage_day(raw, f"{root}/raw", day, RAW)
        raw_day = read_stage(spark, f"{root}/raw", day, RAW)

        history = spark.table(history_table) if spark.catalog.tableExists(history_table) else None
        selected, more = select_new_offers_observed(raw_day, history, day, lookback, cap)
        obs += more
        write_stage_day(selected, f"{root}/selected", day, selected.schema)
        selected_day = read_stage(spark, f"{root}/selected", day).drop("scrap_date")
        enriched, more = _enrich_observed(selected_day, detail_pages, day)
        obs += more
        write_stage_day(enriched, f"{root}/enriched", day, ENRICHED)
        counts = _collect(obs)
    counts["dropped_no_page"] = counts["new_offers"] - counts["with_page"]
    enriched_day = read_stage(spark, f"{root}/enriched", day, ENRICHED).select(*ENRICHED_COLUMNS)
    if enriched_day.isEmpty():
        counts["loaded"] = 0
        return counts

    write_stage_day(curate_offers(enriched_day, run_date=day), f"{root}/curated", day, CURATED)
    curated_day = read_stage(spark, f"{root}/curated", day, CURATED)
    summary = hist.load_days(spark, curated_day, history_table, history_location, days=[day])
    counts.update({"loaded": counts["enriched"], **summary})
    return counts


def backfill_history(spark: SparkSession, enriched: DataFrame, history_table: str, from_date=None,
                     to_date=None, curated_dir: str | None = None, history_location: str | None = None) -> dict:
    """Re-curate the enriched days in ``[from_date, to_date]`` and reload them into history.

    Each day is curated as of itself (deadline years and ``scrap_date``), all
    days go out in one dynamic-overwrite write, and days outside the range
    are untouched, so reruns and overlapping ranges give the same table.
    """
    rows = enriched
    if from_date is not None:
        rows = rows.where(F.col("scrap_date") >= F.lit(as_date(from_date)))
    if to_date is not None:
        rows = rows.where(F.col("scrap_date") <= F.lit(as_date(to_date)))
    curated = curate_offers(rows.select(*ENRICHED_COLUMNS))
    if curated_dir is not None:
        write_stage(curated, curated_dir)
        curated = spark.read.parquet(curated_dir).drop("day")
    return hist.load_days(spark, curated, history_table, history_location)


def write_harvest(listing_pages: DataFrame, raw_dir: str) -> dict:
    """Harvest the pages and replace the raw day snapshots they cover; returns the observed row count."""
    o_raw = Observation("raw_urls")
    with counting_empty_stages(listing_pages.sparkSession):
        raw = harvest_crawled(crawl_pages(listing_pages)).observe(o_raw, F.count(F.lit(1)).alias("raw_urls"))
        write_stage(raw, raw_dir)
        return _collect([o_raw])


def write_enriched(selected: DataFrame, detail_pages: DataFrame, run_date, enriched_dir: str) -> dict:
    """Enrich the selected offers and replace the day's snapshot, an empty typed one if nothing is new.

    Returns the numbers of offers enriched and of those dropped for lack of a page.
    """
    day, spark = as_date(run_date), selected.sparkSession
    chosen = scratch_folder(spark, "selected")
    o_selected = Observation("selected")
    with counting_empty_stages(spark):
        selected.observe(o_selected, F.count(F.lit(1)).alias("selected")).write.parquet(chosen)
        enriched, obs = _enrich_observed(spark.read.parquet(chosen), detail_pages, day)
        write_stage_day(enriched, enriched_dir, day, ENRICHED)
        counts = _collect([o_selected, *obs])
    return {"enriched": counts["enriched"], "dropped_no_page": counts["selected"] - counts["with_page"]}


def write_curated(enriched: DataFrame, curated_dir: str, strict: bool = False) -> None:
    """Curate enriched rows (each as of its own day) and replace their Snappy day directories."""
    write_stage(curate_offers(enriched.select(*ENRICHED_COLUMNS), strict=strict), curated_dir)


def write_quarantine(enriched: DataFrame, accepted_dir: str, quarantine_dir: str, reasons_dir: str | None = None) -> dict[str, int]:
    """Validate enriched rows before curation.

    Accepted rows (one copy per ``(offer_id, scrap_date)``) replace their day
    directories under ``accepted_dir``; quarantined keys with their reason
    and copy count go to ``quarantine_dir``, and all keys with theirs to
    ``reasons_dir`` (by default a scratch folder). Returns the number of keys
    per reason, observed while both are written.
    """
    reasons = quarantine_reasons(enriched)
    spark = enriched.sparkSession
    work = reasons_dir or scratch_folder(spark, "quarantine")
    reasons.write.mode("overwrite").parquet(work)
    stored = spark.read.parquet(work)
    o_bad, o_ok = Observation("reasons"), Observation("accepted")
    with counting_empty_stages(spark):
        bad = stored.where(F.col("reason") != "ok").observe(
            o_bad, F.count(F.when(F.col("reason") == "id_mismatch", 1)).alias("id_mismatch"),
            F.count(F.when(F.col("reason") == "no_page_fields", 1)).alias("no_page_fields"))
        bad.write.mode("overwrite").parquet(quarantine_dir)
        ok_keys = stored.where(F.col("reason") == "ok").select("offer_id", "scrap_date")
        accepted = enriched.dropDuplicates(["offer_id", "scrap_date"]).join(ok_keys, ["offer_id", "scrap_date"], "left_semi")
        write_stage(accepted.observe(o_ok, F.count(F.lit(1)).alias("ok")), accepted_dir)
        return _collect([o_ok, o_bad])
