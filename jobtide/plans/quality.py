"""Data-quality views over the stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import offer_id
from jobtide.schemas import ENRICHED_COLUMNS


def column_null_rates(enriched: DataFrame) -> DataFrame:
    """Share of NULLs per enriched column and snapshot day (empty strings and lists are values).

    One aggregation per day computes all nineteen NULL counts at once; the
    per-day row is then unpivoted to one row per column.
    """
    cols = [c for c in ENRICHED_COLUMNS if c != "scrap_date"]
    per_day = enriched.groupBy("scrap_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols],
    )
    long = per_day.unpivot(["scrap_date", "n_rows"], cols, "column_name", "n_null")
    return long.select("scrap_date", "column_name", "n_rows", F.col("n_null").cast("long").alias("n_null"),
                       (F.col("n_null") / F.col("n_rows")).cast("double").alias("null_rate"))


def duplicate_urls_per_offer(raw: DataFrame) -> DataFrame:
    """Offers listed under two or more URLs on one day, with the URL selection keeps."""
    keyed = raw.withColumn("offer_id", offer_id(F.col("url"))).where(F.col("offer_id").isNotNull())
    grouped = keyed.groupBy("scrap_date", "offer_id").agg(
        F.countDistinct("url").alias("n_urls"),
        F.array_sort(F.collect_set("url")).alias("urls"),
        F.min_by("url", F.struct("listing_url", "page_no", "card_pos")).alias("kept_url"),
    )
    return grouped.where(F.col("n_urls") >= 2)


def listing_lifetimes(raw: DataFrame) -> DataFrame:
    """How long each offer stays listed across the daily raw snapshots."""
    keyed = raw.withColumn("offer_id", offer_id(F.col("url"))).where(F.col("offer_id").isNotNull())
    last_day = raw.select(F.max("scrap_date")).scalar()
    per = keyed.groupBy("offer_id").agg(
        F.min("scrap_date").alias("first_day"),
        F.max("scrap_date").alias("last_day"),
        F.countDistinct("scrap_date").alias("n_days"),
        F.countDistinct("url").alias("n_urls"),
    )
    return per.select(
        "offer_id", "first_day", "last_day", "n_days",
        (F.datediff("last_day", "first_day") + 1).cast("int").alias("span_days"),
        "n_urls", (F.col("last_day") == last_day).alias("still_listed"),
    )


DUPLICATE_URLS_PER_OFFER_SQL = """
WITH k AS (SELECT *, regexp_extract(url, ',oferta,(\\d+)', 1) AS offer_id FROM raw_listings)
SELECT scrap_date, offer_id, count(DISTINCT url) AS n_urls, list_sort(list(DISTINCT url)) AS urls,
       arg_min(url, (listing_url, page_no, card_pos)) AS kept_url
FROM k WHERE offer_id <> '' GROUP BY 1, 2 HAVING count(DISTINCT url) >= 2"""

LISTING_LIFETIMES_SQL = """
WITH k AS (SELECT *, regexp_extract(url, ',oferta,(\\d+)', 1) AS offer_id FROM raw_listings)
SELECT offer_id, min(scrap_date) AS first_day, max(scrap_date) AS last_day,
       count(DISTINCT scrap_date) AS n_days, (max(scrap_date) - min(scrap_date) + 1)::INTEGER AS span_days,
       count(DISTINCT url) AS n_urls, max(scrap_date) = (SELECT max(scrap_date) FROM raw_listings) AS still_listed
FROM k WHERE offer_id <> '' GROUP BY 1"""

COLUMN_NULL_RATES_SQL = """
UNPIVOT (SELECT scrap_date, count(*) AS n_rows,
  count(*) FILTER (WHERE job_title IS NULL) AS job_title,
  count(*) FILTER (WHERE company_name IS NULL) AS company_name,
  count(*) FILTER (WHERE salary_raw IS NULL) AS salary_raw,
  count(*) FILTER (WHERE salary_unit_raw IS NULL) AS salary_unit_raw,
  count(*) FILTER (WHERE valid_until_raw IS NULL) AS valid_until_raw,
  count(*) FILTER (WHERE location IS NULL) AS location,
  count(*) FILTER (WHERE contract_type IS NULL) AS contract_type,
  count(*) FILTER (WHERE work_schedule IS NULL) AS work_schedule,
  count(*) FILTER (WHERE position_level IS NULL) AS position_level,
  count(*) FILTER (WHERE work_mode IS NULL) AS work_mode,
  count(*) FILTER (WHERE specialization IS NULL) AS specialization,
  count(*) FILTER (WHERE responsibilities_list IS NULL) AS responsibilities_list,
  count(*) FILTER (WHERE requirements_mandatory IS NULL) AS requirements_mandatory,
  count(*) FILTER (WHERE requirements_optional IS NULL) AS requirements_optional,
  count(*) FILTER (WHERE technologies_required IS NULL) AS technologies_required,
  count(*) FILTER (WHERE technologies_optional IS NULL) AS technologies_optional,
  count(*) FILTER (WHERE url IS NULL) AS url,
  count(*) FILTER (WHERE date_added_raw IS NULL) AS date_added_raw,
  count(*) FILTER (WHERE offer_id IS NULL) AS offer_id
  FROM enriched_offers GROUP BY scrap_date)
ON COLUMNS(* EXCLUDE (scrap_date, n_rows)) INTO NAME column_name VALUE n_null"""

COLUMN_NULL_RATES_SQL = (
    "SELECT scrap_date, column_name, n_rows, n_null, n_null::DOUBLE / n_rows AS null_rate FROM ("
    + COLUMN_NULL_RATES_SQL + ")"
)


def offer_stage_funnel(raw: DataFrame, enriched: DataFrame, history: DataFrame,
                       lookback: int = 45, cap: int = 20000) -> DataFrame:
    """Per crawl day: offers listed, new, selected, enriched and loaded.

    ``n_new`` counts listed ids with no history load in the ``lookback`` days
    before the day (an equi-join on the id with a date-range condition, so
    each id meets only its own few loads); ``n_selected`` applies the daily
    cap to that count. Enriched and loaded ids are counted from their stages.
    """
    listed = raw.select(offer_id(F.col("url")).alias("offer_id"), "scrap_date") \
        .where(F.col("offer_id").isNotNull()).distinct()
    loads = history.where(F.col("offer_id").isNotNull()).select("offer_id", F.col("scrap_date").alias("_h")).distinct()
    seen = (listed.offer_id == loads.offer_id) & (loads._h >= F.date_sub(listed.scrap_date, lookback)) \
        & (loads._h < listed.scrap_date)
    new = listed.join(loads, seen, "left_anti")
    per_day = listed.groupBy("scrap_date").agg(F.count(F.lit(1)).alias("n_listed"))
    new_day = new.groupBy("scrap_date").agg(F.count(F.lit(1)).alias("n_new"))
    enr_day = enriched.groupBy("scrap_date").agg(F.countDistinct("offer_id").alias("n_enriched"))
    load_day = history.groupBy("scrap_date").agg(F.countDistinct("offer_id").alias("n_loaded"))
    out = per_day.join(new_day, "scrap_date", "left").join(enr_day, "scrap_date", "left") \
        .join(load_day, "scrap_date", "left")
    n_new = F.coalesce(F.col("n_new"), F.lit(0))
    return out.select(
        "scrap_date", "n_listed", n_new.alias("n_new"),
        F.least(n_new, F.lit(cap).cast("long")).alias("n_selected"),
        F.coalesce(F.col("n_enriched"), F.lit(0)).alias("n_enriched"),
        F.coalesce(F.col("n_loaded"), F.lit(0)).alias("n_loaded"),
    )


OFFER_STAGE_FUNNEL_SQL = """
WITH l AS (SELECT DISTINCT regexp_extract(url, ',oferta,(\\d+)', 1) AS offer_id, scrap_date FROM raw_listings),
listed AS (SELECT * FROM l WHERE offer_id <> ''),
n AS (SELECT * FROM listed WHERE NOT EXISTS (
        SELECT 1 FROM offer_history h WHERE h.offer_id = listed.offer_id
          AND h.scrap_date >= listed.scrap_date - INTERVAL 45 DAY AND h.scrap_date < listed.scrap_date)),
a AS (SELECT scrap_date, count(*) AS n_listed FROM listed GROUP BY 1),
b AS (SELECT scrap_date, count(*) AS n_new FROM n GROUP BY 1),
c AS (SELECT scrap_date, count(DISTINCT offer_id) AS n_enriched FROM enriched_offers GROUP BY 1),
d AS (SELECT scrap_date, count(DISTINCT offer_id) AS n_loaded FROM offer_history GROUP BY 1)
SELECT a.scrap_date, n_listed, coalesce(n_new, 0) AS n_new, least(coalesce(n_new, 0), 20000) AS n_selected,
       coalesce(n_enriched, 0) AS n_enriched, coalesce(n_loaded, 0) AS n_loaded
FROM a LEFT JOIN b USING (scrap_date) LEFT JOIN c USING (scrap_date) LEFT JOIN d USING (scrap_date)"""


def listing_position_drift(raw: DataFrame) -> DataFrame:
    """For offers listed on two or more days of a search: first and last position and the page shift.

    The first position is the offer's earliest card on its first day, the last
    its earliest card on its last day; one aggregation per (search, offer).
    """
    keyed = raw.withColumn("offer_id", offer_id(F.col("url"))).where(F.col("offer_id").isNotNull())
    pos = F.struct("page_no", "card_pos")
    per = keyed.groupBy("listing_url", "offer_id").agg(
        F.countDistinct("scrap_date").alias("n_days"),
        F.min("scrap_date").alias("first_day"),
        F.max("scrap_date").alias("last_day"),
        F.min_by(pos, F.struct("scrap_date", "page_no", "card_pos")).alias("_first"),
        F.max_by(pos, F.struct(F.col("scrap_date"), -F.col("page_no"), -F.col("card_pos"))).alias("_last"),
    )
    return per.where(F.col("n_days") >= 2).select(
        "listing_url", "offer_id", "n_days", "first_day",
        F.col("_first.page_no").alias("first_page"), F.col("_first.card_pos").alias("first_card"),
        "last_day", F.col("_last.page_no").alias("last_page"), F.col("_last.card_pos").alias("last_card"),
        (F.col("_last.page_no") - F.col("_first.page_no")).alias("page_shift"),
    )


LISTING_POSITION_DRIFT_SQL = """
WITH k AS (SELECT *, regexp_extract(url, ',oferta,(\\d+)', 1) AS offer_id FROM raw_listings),
g AS (SELECT listing_url, offer_id, count(DISTINCT scrap_date) AS n_days, min(scrap_date) AS first_day,
             max(scrap_date) AS last_day,
             arg_min(page_no, (scrap_date, page_no, card_pos)) AS first_page,
             arg_min(card_pos, (scrap_date, page_no, card_pos)) AS first_card,
             arg_max(page_no, (scrap_date, -page_no, -card_pos)) AS last_page,
             arg_max(card_pos, (scrap_date, -page_no, -card_pos)) AS last_card
      FROM k WHERE offer_id <> '' GROUP BY 1, 2)
SELECT listing_url, offer_id, n_days, first_day, first_page, first_card, last_day, last_page, last_card,
       last_page - first_page AS page_shift
FROM g WHERE n_days >= 2"""
