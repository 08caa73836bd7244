"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet table per name (``<dir>/<name>.parquet``):
``listing_pages``, ``detail_pages``, ``raw_listings``, ``enriched_offers`` and
``offer_history``, plus ``pages`` for generic web pages. Jobs return
DataFrames. Most are lazy; those that need materialised intermediate results
(funnel counts, model fitting, checkpointed sorts for exact quantiles and
ranks) run those steps when called, writing only to the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import current as cur_ops
from jobtide.operators import extract, selection
from jobtide.plans import curate as curate_plan
from jobtide.operators.ranking import scratch_folder
from jobtide.plans import approx, audit, companies, daily, dashboard, harvest, models, quality, reprocess, stacks, timelines
from jobtide.plans import normalizers as norm
from jobtide.plans import reports as rep
from jobtide.schemas import CURATED, ENRICHED, RAW
from jobtide.sources.stages import read_stage, read_stage_days, read_table


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "offer_history")


def _enriched(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "enriched_offers")


# ---- curation and single-rule views of the enriched stage

def curate_offers(spark: SparkSession, tables: str) -> DataFrame:
    return curate_plan.curate_offers(_enriched(spark, tables))


def curate_offers_strict(spark: SparkSession, tables: str) -> DataFrame:
    return curate_plan.curate_offers(_enriched(spark, tables), strict=True)


def quarantine_bad_offers(spark: SparkSession, tables: str) -> DataFrame:
    return curate_plan.quarantine_reasons(_enriched(spark, tables))


def parse_salaries(spark: SparkSession, tables: str) -> DataFrame:
    return norm.parse_salaries(_enriched(spark, tables))


def parse_valid_until(spark: SparkSession, tables: str) -> DataFrame:
    return norm.parse_valid_until_view(_enriched(spark, tables))


def parse_date_added(spark: SparkSession, tables: str) -> DataFrame:
    return norm.parse_date_added_view(_enriched(spark, tables))


def classify_work_terms(spark: SparkSession, tables: str) -> DataFrame:
    return norm.classify_work_terms(_enriched(spark, tables))


def classify_contract_type(spark: SparkSession, tables: str) -> DataFrame:
    return norm.classify_contract_type_view(_enriched(spark, tables))


def classify_position_level(spark: SparkSession, tables: str) -> DataFrame:
    return norm.classify_position_level_view(_enriched(spark, tables))


def extract_city(spark: SparkSession, tables: str) -> DataFrame:
    return norm.extract_city_view(_enriched(spark, tables))


def extract_region(spark: SparkSession, tables: str) -> DataFrame:
    return norm.extract_region_view(_enriched(spark, tables))


def classify_specializations(spark: SparkSession, tables: str) -> DataFrame:
    return norm.classify_specializations(_enriched(spark, tables))


# ---- history views and reports

def current_offers(spark: SparkSession, tables: str) -> DataFrame:
    return cur_ops.current_offers(_history(spark, tables))


def open_offers_as_of(spark: SparkSession, tables: str, as_of: str = "2025-10-23") -> DataFrame:
    return cur_ops.open_offers_as_of(_history(spark, tables), as_of)


def offers_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return rep.offers_by_region(_history(spark, tables))


def offers_by_city(spark: SparkSession, tables: str) -> DataFrame:
    return rep.offers_by_city(_history(spark, tables))


def technology_demand(spark: SparkSession, tables: str) -> DataFrame:
    return rep.technology_demand(_history(spark, tables))


def avg_salary_by_city_technology(spark: SparkSession, tables: str) -> DataFrame:
    return rep.avg_salary_by_city_technology(_history(spark, tables))


def offers_per_company(spark: SparkSession, tables: str, k: int | None = None) -> DataFrame:
    return rep.offers_per_company(_history(spark, tables), k)


def posting_trend(spark: SparkSession, tables: str, grain: str = "week") -> DataFrame:
    return rep.posting_trend(_history(spark, tables), grain)


def salary_distribution(spark: SparkSession, tables: str, width: float = 2000.0) -> DataFrame:
    return rep.salary_distribution(_history(spark, tables), width)


def salary_by_position_level(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_by_position_level(_history(spark, tables))


def salary_by_contract_type(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_by_contract_type(_history(spark, tables))


def salary_by_specialization(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_by_specialization(_history(spark, tables))


def salary_by_work_mode(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_by_work_mode(_history(spark, tables))


def salary_percentiles_by_city(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_percentiles_by_city(_history(spark, tables))


def salary_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_outliers(_history(spark, tables))


def salary_range_width(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_range_width(_history(spark, tables))


def technology_salary_premium(spark: SparkSession, tables: str) -> DataFrame:
    return rep.technology_salary_premium(_history(spark, tables))


def work_mode_share_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return rep.work_mode_share_by_region(_history(spark, tables))


def contract_mix_by_specialization(spark: SparkSession, tables: str) -> DataFrame:
    return rep.contract_mix_by_specialization(_history(spark, tables))


def salary_transparency_by_company(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_transparency_by_company(_history(spark, tables))


def city_region_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return rep.city_region_pairs(_history(spark, tables))


def offer_validity_days(spark: SparkSession, tables: str) -> DataFrame:
    return rep.offer_validity_days(_history(spark, tables))


def technology_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    return rep.technology_cooccurrence(_history(spark, tables))


def top_technologies_per_specialization(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    return rep.top_technologies_per_specialization(_history(spark, tables), k)


def top_companies_per_city(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    return rep.top_companies_per_city(_history(spark, tables), k)


def common_requirements(spark: SparkSession, tables: str) -> DataFrame:
    return rep.common_requirements(_history(spark, tables))


def repeated_postings(spark: SparkSession, tables: str) -> DataFrame:
    return rep.repeated_postings(_history(spark, tables))


def remote_share_trend(spark: SparkSession, tables: str) -> DataFrame:
    return rep.remote_share_trend(_history(spark, tables))


def technology_trend_weekly(spark: SparkSession, tables: str) -> DataFrame:
    return rep.technology_trend_weekly(_history(spark, tables))


def posting_lag(spark: SparkSession, tables: str) -> DataFrame:
    return rep.posting_lag(_history(spark, tables))


def company_hiring_trend(spark: SparkSession, tables: str) -> DataFrame:
    return rep.company_hiring_trend(_history(spark, tables))


def new_offers_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return rep.new_offers_per_day(_history(spark, tables))


def daily_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    return rep.daily_partition_counts(_history(spark, tables))


def reingested_offers(spark: SparkSession, tables: str) -> DataFrame:
    return rep.reingested_offers(_history(spark, tables))


# ---- stage quality

def column_null_rates(spark: SparkSession, tables: str) -> DataFrame:
    return quality.column_null_rates(_enriched(spark, tables))


def duplicate_urls_per_offer(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_urls_per_offer(read_table(spark, tables, "raw_listings"))


def listing_lifetimes(spark: SparkSession, tables: str) -> DataFrame:
    return quality.listing_lifetimes(read_table(spark, tables, "raw_listings"))


def detail_fetch_failures(spark: SparkSession, tables: str) -> DataFrame:
    return selection.detail_fetch_failures(read_table(spark, tables, "detail_pages"))


# ---- extraction and the daily selection

def extract_listing_cards(spark: SparkSession, tables: str) -> DataFrame:
    return extract.listing_cards(read_table(spark, tables, "listing_pages"))


def harvest_listings(spark: SparkSession, tables: str) -> DataFrame:
    return harvest.harvest_listings(read_table(spark, tables, "listing_pages"))


def listing_page_health(spark: SparkSession, tables: str) -> DataFrame:
    return harvest.listing_page_health(read_table(spark, tables, "listing_pages"))


def extract_offer_details(spark: SparkSession, tables: str) -> DataFrame:
    return extract.offer_details(read_table(spark, tables, "detail_pages"))


def resolve_page_links(spark: SparkSession, tables: str) -> DataFrame:
    return extract.page_links(read_table(spark, tables, "pages"))


# First heading and navigation items: the default fields read from arbitrary pages.
DEFAULT_PAGE_FIELDS = {
    "title": ("title", "first"),
    "heading": ("h1", "first"),
    "nav_items": ("nav li", "all"),
}


def extract_page_fields(spark: SparkSession, tables: str, fields: dict | None = None) -> DataFrame:
    return extract.page_fields(read_table(spark, tables, "pages"), fields or DEFAULT_PAGE_FIELDS)


def recent_offer_ids(spark: SparkSession, tables: str, run_date: str = "2025-10-23", days: int = 45) -> DataFrame:
    return selection.recent_offer_ids(_history(spark, tables), run_date, days, spark)


def select_new_offers(spark: SparkSession, tables: str, run_date: str = "2025-10-22") -> DataFrame:
    return selection.select_new_offers(read_table(spark, tables, "raw_listings"), _history(spark, tables), run_date)


def enrich_offers(spark: SparkSession, tables: str, run_date: str = "2025-10-22") -> DataFrame:
    selected = select_new_offers(spark, tables, run_date)
    return daily.enrich_offers(selected, read_table(spark, tables, "detail_pages"), run_date)


def run_counts(spark: SparkSession, tables: str, run_date: str = "2025-10-22") -> DataFrame:
    return daily.run_counts(
        spark, read_table(spark, tables, "listing_pages"), read_table(spark, tables, "detail_pages"),
        read_table(spark, tables, "raw_listings"), _history(spark, tables), run_date)


def load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Row count, partition count and last file modification time of the stored history."""
    t = _history(spark, tables)
    return t.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("scrap_date").alias("n_partitions"),
        F.max(F.col("_metadata.file_modification_time")).alias("last_modified"),
    )


# ---- employer clusters and approximate metrics

def company_alias_clusters(spark: SparkSession, tables: str) -> DataFrame:
    return companies.company_alias_clusters(_enriched(spark, tables))


def approx_distinct_offers_by_company(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_distinct_offers_by_company(_history(spark, tables))


def approx_salary_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_salary_quantiles(_history(spark, tables))


def approx_top_technologies(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_top_technologies(_history(spark, tables))


# ---- models

def salary_prediction(spark: SparkSession, tables: str) -> DataFrame:
    return models.salary_prediction(_history(spark, tables))[0]


def salary_prediction_report(spark: SparkSession, tables: str) -> DataFrame:
    return models.salary_prediction(_history(spark, tables))[1]


def specialization_classifier(spark: SparkSession, tables: str) -> DataFrame:
    return models.specialization_classifier(_history(spark, tables))[0]


def specialization_classifier_report(spark: SparkSession, tables: str) -> DataFrame:
    return models.specialization_classifier(_history(spark, tables))[1]


# ---- further views

def offers_by_contract_and_mode(spark: SparkSession, tables: str) -> DataFrame:
    return rep.offers_by_contract_and_mode(_history(spark, tables))


def deadline_changes(spark: SparkSession, tables: str) -> DataFrame:
    return rep.deadline_changes(_history(spark, tables))


def company_salary_bands(spark: SparkSession, tables: str) -> DataFrame:
    return rep.company_salary_bands(_history(spark, tables))


def harvest_dedup_loss(spark: SparkSession, tables: str) -> DataFrame:
    return harvest.harvest_dedup_loss(read_table(spark, tables, "listing_pages"))


def salary_changes_on_reingest(spark: SparkSession, tables: str) -> DataFrame:
    return rep.salary_changes_on_reingest(_history(spark, tables))


def offer_stage_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return quality.offer_stage_funnel(read_table(spark, tables, "raw_listings"), _enriched(spark, tables),
                                      _history(spark, tables))


def listing_position_drift(spark: SparkSession, tables: str) -> DataFrame:
    return quality.listing_position_drift(read_table(spark, tables, "raw_listings"))


# ---- audits, timelines and the dashboard's summary table

def technology_stacks(spark: SparkSession, tables: str, min_percent: float = 1) -> DataFrame:
    return stacks.technology_stacks(_history(spark, tables), min_percent)


def refresh_dashboard(spark: SparkSession, tables: str, table_dir: str | None = None) -> DataFrame:
    """The summary table, replaced in ``table_dir`` (by default a new folder beside the checkpoints)."""
    return dashboard.refresh_summary(_history(spark, tables), table_dir or scratch_folder(spark, "dashboard"))


def verify_history(spark: SparkSession, tables: str, report_dir: str | None = None) -> DataFrame:
    return audit.verify_history(_enriched(spark, tables), _history(spark, tables), report_dir or scratch_folder(spark, "verify"))


def check_history_quality(spark: SparkSession, tables: str, report_dir: str | None = None) -> DataFrame:
    return audit.write_quality_report(_history(spark, tables), report_dir or scratch_folder(spark, "quality"))


def watch_daily_volumes(spark: SparkSession, tables: str, days: int = 7, factor: float = 2) -> DataFrame:
    """Daily volumes of the three stages; days that are not ok are also logged as warnings."""
    volumes = audit.watch_daily_volumes(read_table(spark, tables, "raw_listings"), _enriched(spark, tables),
                                        _history(spark, tables), days, factor).checkpoint()
    audit.warn_of_volumes(volumes)
    return volumes


def offer_versions(spark: SparkSession, tables: str) -> DataFrame:
    return timelines.offer_versions(_history(spark, tables))


def employer_posting_cadence(spark: SparkSession, tables: str) -> DataFrame:
    return timelines.employer_posting_cadence(_history(spark, tables))


# ---- stages stored as day snapshots and read back; folders default to new ones beside the checkpoints

def store_harvest(spark: SparkSession, tables: str, raw_dir: str | None = None) -> DataFrame:
    """:func:`harvest_listings`, stored as one raw snapshot per crawl day."""
    raw_dir = raw_dir or scratch_folder(spark, "raw")
    daily.write_harvest(read_table(spark, tables, "listing_pages"), raw_dir)
    return read_stage_days(spark, raw_dir, RAW)


def store_enriched_offers(spark: SparkSession, tables: str, run_date: str = "2025-10-22", enriched_dir: str | None = None) -> DataFrame:
    """:func:`enrich_offers`, stored as the snapshot of ``run_date``."""
    enriched_dir = enriched_dir or scratch_folder(spark, "enriched")
    daily.write_enriched(select_new_offers(spark, tables, run_date), read_table(spark, tables, "detail_pages"), run_date, enriched_dir)
    return read_stage(spark, enriched_dir, run_date, ENRICHED)


def store_curated_offers(spark: SparkSession, tables: str, curated_dir: str | None = None) -> DataFrame:
    """:func:`curate_offers`, stored as one curated snapshot per day."""
    curated_dir = curated_dir or scratch_folder(spark, "curated")
    daily.write_curated(_enriched(spark, tables), curated_dir)
    return read_stage_days(spark, curated_dir, CURATED)


def store_quarantine(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """:func:`quarantine_bad_offers`, with accepted and quarantined rows stored apart under ``out_dir``."""
    out = (out_dir or scratch_folder(spark, "validated")).rstrip("/")
    daily.write_quarantine(_enriched(spark, tables), f"{out}/accepted", f"{out}/quarantined", f"{out}/reasons")
    return spark.read.parquet(f"{out}/reasons")


def reprocess_offer_pages(spark: SparkSession, tables: str, curated_dir: str | None = None) -> DataFrame:
    """All stored offer pages read and curated anew, with the newer work-mode element and agency contracts."""
    return reprocess.reprocess_offer_pages(read_table(spark, tables, "detail_pages"), read_table(spark, tables, "raw_listings"),
                                           curated_dir or scratch_folder(spark, "reprocessed"))
