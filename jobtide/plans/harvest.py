"""Harvest: fetched listing pages -> the raw link stage.

Each crawl (one ``listing_url`` on one ``scrap_date``) is read up to its end:
the first fetched page without a complete card. Failed fetches are skipped
and do not end a crawl, and at most ``max_pages`` pages are read. Cards of the
kept pages are then deduplicated per ``(scrap_date, url)``, keeping the first
card in ``(listing_url, page_no, card_pos)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.dedupe import first_per_key
from jobtide.operators.extract import BOARD_BASE_URL, listing_page_cards
from jobtide.operators.ranking import checkpoint_dir

MAX_PAGES = 1000
CRAWL = ["scrap_date", "listing_url"]


def crawl_pages(listing_pages: DataFrame, base_url: str = BOARD_BASE_URL, max_pages: int | None = MAX_PAGES) -> DataFrame:
    """One row per fetched page with its cards, counts and whether harvest keeps it.

    Adds ``n_cards``, ``n_complete``, ``end_page`` (smallest page of the crawl
    that was fetched and has no complete card) and ``kept``. The parsed pages
    (cards, not HTML) are checkpointed to the shared folder, so each page is
    parsed once although the crawl rule reads them twice.
    """
    checkpoint_dir(listing_pages.sparkSession)
    parsed = listing_page_cards(listing_pages, base_url).checkpoint(eager=True)
    return mark_crawl_ends(parsed, max_pages)


def mark_crawl_ends(pages: DataFrame, max_pages: int | None = MAX_PAGES) -> DataFrame:
    """Crawl-level rules over pages already parsed by ``listing_page_cards``.

    The end page of each crawl is an aggregation (combined map-side, so one
    huge crawl is not gathered in one task), joined back by crawl key; the
    planner broadcasts the one-row-per-crawl side when its runtime size allows.
    """
    n_complete = F.size(F.filter(F.col("cards"), lambda c: c["complete"]))
    pages = pages.withColumn("n_cards", F.size("cards")).withColumn("n_complete", n_complete)
    is_end = (~F.col("failed")) & (F.col("n_complete") == 0)
    ends = pages.where(is_end).groupBy(*CRAWL).agg(F.min("page_no").alias("end_page"))
    pages = pages.join(ends, CRAWL, "left")
    kept = (~F.col("failed")) & (F.col("end_page").isNull() | (F.col("page_no") < F.col("end_page")))
    if max_pages is not None:
        kept = kept & (F.col("page_no") >= 1) & (F.col("page_no") <= F.lit(int(max_pages)))
    return pages.withColumn("kept", kept)


def kept_cards(crawled: DataFrame) -> DataFrame:
    """Complete cards of the pages harvest keeps."""
    cards = crawled.where("kept").select(*CRAWL, "page_no", F.explode("cards").alias("c"))
    return cards.where(F.col("c.complete")).select(
        F.col("c.title_raw").alias("title_raw"),
        F.col("c.company_raw").alias("company_raw"),
        F.col("c.date_added_raw").alias("date_added_raw"),
        F.col("c.url").alias("url"),
        "listing_url", "page_no",
        F.col("c.card_pos").alias("card_pos"),
        "scrap_date",
    )


def harvest_listings(listing_pages: DataFrame, base_url: str = BOARD_BASE_URL,
                     max_pages: int | None = MAX_PAGES) -> DataFrame:
    """The raw link stage: one row per ``(scrap_date, url)``, first complete card kept."""
    return harvest_crawled(crawl_pages(listing_pages, base_url, max_pages))


def harvest_crawled(crawled: DataFrame) -> DataFrame:
    """The raw link stage from pages already read by :func:`crawl_pages`."""
    cards = kept_cards(crawled)
    firsts = first_per_key(
        cards, ["scrap_date", "url"], ["listing_url", "page_no", "card_pos"],
        ["title_raw", "company_raw", "date_added_raw", "listing_url", "page_no", "card_pos"],
    )
    return firsts.select("title_raw", "company_raw", "date_added_raw", "url", "listing_url",
                         "page_no", "card_pos", "scrap_date")


def listing_page_health(listing_pages: DataFrame, base_url: str = BOARD_BASE_URL,
                        max_pages: int | None = MAX_PAGES) -> DataFrame:
    """Per crawl: pages, failures, cards, where the list ended and what lay past it."""
    crawled = crawl_pages(listing_pages, base_url, max_pages)
    return crawled.groupBy(*CRAWL).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("failed"), 1)).alias("n_failed"),
        F.sum("n_cards").cast("long").alias("n_cards"),
        F.sum("n_complete").cast("long").alias("n_complete"),
        F.min("end_page").cast("int").alias("end_page"),
        F.count(F.when(F.col("page_no") > F.col("end_page"), 1)).alias("n_after_end"),
        F.sum(F.when(F.col("kept"), F.col("n_complete")).otherwise(0)).cast("long").alias("n_kept_cards"),
    )


def harvest_dedup_loss(listing_pages: DataFrame, base_url: str = BOARD_BASE_URL,
                       max_pages: int | None = MAX_PAGES) -> DataFrame:
    """Per crawl day: complete cards on kept pages and what deduplication removed from them.

    ``dropped_same_url`` counts cards repeating a URL already kept that day;
    ``dropped_same_offer`` counts URLs whose offer id is already kept under
    another URL (what new-offer selection later merges).
    """
    from jobtide.functions.text import offer_id

    cards = kept_cards(crawl_pages(listing_pages, base_url, max_pages))
    per_day = cards.groupBy("scrap_date").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.countDistinct("url").alias("n_urls"),
        F.countDistinct(offer_id(F.col("url"))).alias("n_offers"),
        F.countDistinct(F.when(offer_id(F.col("url")).isNotNull(), F.col("url"))).alias("n_keyed"),
    )
    return per_day.select(
        "scrap_date", "n_cards", "n_urls", "n_offers",
        (F.col("n_cards") - F.col("n_urls")).alias("dropped_same_url"),
        (F.col("n_keyed") - F.col("n_offers")).alias("dropped_same_offer"),
    )
