"""Stored offer pages read and curated anew, under selectors and label rules that the caller gives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.labels import LABEL_RULES
from jobtide.functions.text import offer_id
from jobtide.operators.dedupe import last_per_key
from jobtide.operators.extract import offer_details
from jobtide.operators.html import is_tag
from jobtide.operators.pages import LIST_SELECTORS, TEXT_SELECTORS
from jobtide.plans.curate import curate_offers
from jobtide.schemas import CURATED, PAGE_FIELDS
from jobtide.sources.stages import read_stage_days, write_stage

#: The board's newer element for work modes, read where the usual ones are missing.
WIDER_TEXT_SELECTORS = TEXT_SELECTORS | {
    "work_mode": [*TEXT_SELECTORS["work_mode"], is_tag("li", data_test="sections-benefit-work-modes-other")]}
#: Agency contracts, tested after all other forms.
WIDER_LABEL_RULES = {"contract_type": [*LABEL_RULES["contract_type"], ("agency", ["agencyjn"])]}


def reprocess_offer_pages(detail_pages: DataFrame, raw: DataFrame, curated_dir: str, text_selectors: dict = WIDER_TEXT_SELECTORS,
                          list_selectors: dict = LIST_SELECTORS, label_rules: dict = WIDER_LABEL_RULES) -> DataFrame:
    """Curate the latest fetched page of every URL and crawl day, and replace those days' snapshots in ``curated_dir``.

    Returns the rows read back. A page that matches no selector stays, with
    the labels of missing values. The posting date comes from the day's raw
    links. Pages are parsed where they lie; only the fields read from them are
    shuffled, to leave out earlier fetches.
    """
    parsed = offer_details(detail_pages, ["scrap_date", "url", "fetched_at", "fetch_id"], text_selectors, list_selectors)
    latest = last_per_key(parsed, ["scrap_date", "url"], ["fetched_at", "fetch_id"], PAGE_FIELDS)
    listed = raw.groupBy("scrap_date", "url").agg(F.first("date_added_raw").alias("date_added_raw"))
    enriched = latest.join(listed, ["scrap_date", "url"], "left").withColumn("offer_id", offer_id(F.col("url")))
    write_stage(curate_offers(enriched, label_rules=label_rules), curated_dir)
    days = read_stage_days(detail_pages.sparkSession, curated_dir, CURATED)
    return days.join(F.broadcast(detail_pages.select("scrap_date").distinct()), "scrap_date", "left_semi")  # a row per crawl day
