"""New-offer selection: which listed offers a daily run fetches and enriches.

An offer is new on ``run_date`` when no history partition in
``[run_date - lookback, run_date)`` holds its id. The upper bound excludes the
run date itself, so rerunning a day selects the same offers again, and a
missing history table counts as empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobtide.functions.text import offer_id
from jobtide.operators.dedupe import first_per_key, last_per_key

LOOKBACK_DAYS = 45
BATCH_CAP = 20000
LISTING_ORDER = ["listing_url", "page_no", "card_pos"]


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def lookback_window(history: DataFrame | None, run_date, days: int = LOOKBACK_DAYS) -> DataFrame | None:
    """History rows of the lookback window; a filter on the partition column only."""
    if history is None:
        return None
    run = as_date(run_date)
    lo = run - dt.timedelta(days=days)
    return history.where((F.col("scrap_date") >= F.lit(lo)) & (F.col("scrap_date") < F.lit(run)))


def recent_offer_ids(history: DataFrame | None, run_date, days: int = LOOKBACK_DAYS, spark=None) -> DataFrame:
    """Distinct ids loaded in the lookback window, with their last day and number of loads."""
    window = lookback_window(history, run_date, days)
    if window is None:
        return spark.createDataFrame([], "offer_id string, last_scrap_date date, n_loads bigint")
    ids = window.where(F.col("offer_id").isNotNull()).select("offer_id", "scrap_date")
    return ids.groupBy("offer_id").agg(
        F.max("scrap_date").alias("last_scrap_date"),
        F.countDistinct("scrap_date").alias("n_loads"),
    )


def unique_offers(keyed: DataFrame) -> DataFrame:
    """First row per offer id in listing order: merges URLs differing in slug or query."""
    return first_per_key(keyed, ["offer_id"], LISTING_ORDER, ["url", "date_added_raw", *LISTING_ORDER])


def select_new_offers(raw: DataFrame, history: DataFrame | None, run_date,
                      lookback: int = LOOKBACK_DAYS, cap: int | None = BATCH_CAP) -> DataFrame:
    """Offers of ``run_date`` not loaded in the lookback window, first ``cap`` in listing order."""
    return select_new_offers_observed(raw, history, run_date, lookback, cap)[0]


def select_new_offers_observed(raw: DataFrame, history: DataFrame | None, run_date,
                               lookback: int = LOOKBACK_DAYS,
                               cap: int | None = BATCH_CAP) -> tuple[DataFrame, list[Observation]]:
    """The selection plus ``Observation`` s of its funnel, filled when the result is computed.

    Counts: candidates and keyed rows of the day, unique ids, ids seen in the
    lookback window, new offers. The exclusion is a left join with a flag (so
    seen ids can be counted) on the distinct ids of the window; the planner
    picks broadcast or shuffle by the runtime size of each side, as history
    can be large. The cap is a top-k (``TakeOrderedAndProject``), so only
    ``cap`` rows per task travel to the final merge.
    """
    day = as_date(run_date)
    o_cand, o_uniq, o_new = Observation("candidates"), Observation("unique_ids"), Observation("new_offers")
    cands = raw.where(F.col("scrap_date") == F.lit(day)).withColumn("offer_id", offer_id(F.col("url")))
    cands = cands.observe(o_cand, F.count(F.lit(1)).alias("candidates"), F.count("offer_id").alias("keyed"))
    uniq = unique_offers(cands.where(F.col("offer_id").isNotNull()))
    window = lookback_window(history, day, lookback)
    if window is not None:
        seen = window.where(F.col("offer_id").isNotNull()).select("offer_id").distinct().withColumn("_seen", F.lit(1))
        flagged = uniq.join(seen, "offer_id", "left")
    else:
        flagged = uniq.withColumn("_seen", F.lit(None).cast("int"))
    flagged = flagged.observe(o_uniq, F.count(F.lit(1)).alias("unique_ids"), F.count("_seen").alias("seen_ids"))
    new = flagged.where(F.col("_seen").isNull()).drop("_seen")
    cols = ["offer_id", "url", "date_added_raw", *LISTING_ORDER]
    if cap is not None:
        new = new.orderBy(*LISTING_ORDER, "offer_id").limit(int(cap))
    new = new.select(*cols).observe(o_new, F.count(F.lit(1)).alias("new_offers"))
    return new, [o_cand, o_uniq, o_new]


def latest_pages(detail_pages: DataFrame) -> DataFrame:
    """Per URL the latest fetch with a page (max ``fetched_at``, then max ``fetch_id``)."""
    ok = detail_pages.where(F.col("html").isNotNull()).select("url", "fetched_at", "fetch_id", "html")
    return last_per_key(ok, ["url"], ["fetched_at", "fetch_id"], ["fetch_id", "fetched_at", "html"])


def detail_fetch_failures(detail_pages: DataFrame) -> DataFrame:
    """URLs all of whose fetches failed, with their attempts."""
    per_url = detail_pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count("html").alias("_ok"),
        F.min("fetched_at").cast("timestamp").alias("first_fetched_at"),
        F.max("fetched_at").cast("timestamp").alias("last_fetched_at"),
        F.max("scrap_date").alias("scrap_date"),
    )
    return per_url.where(F.col("_ok") == 0).drop("_ok")


def select_new_offers_sql(run_date: str = "2025-10-22", lookback: int = LOOKBACK_DAYS, cap: int = BATCH_CAP) -> str:
    """The selection stated in DuckDB SQL over ``raw_listings`` and ``offer_history``."""
    return f"""
WITH k AS (SELECT *, regexp_extract(url, ',oferta,(\\d+)', 1) AS offer_id FROM raw_listings
           WHERE scrap_date = DATE '{run_date}'),
f AS (SELECT * FROM k WHERE offer_id <> ''
      QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY listing_url, page_no, card_pos) = 1),
seen AS (SELECT DISTINCT offer_id FROM offer_history
         WHERE scrap_date >= DATE '{run_date}' - INTERVAL {lookback} DAY AND scrap_date < DATE '{run_date}')
SELECT offer_id, url, date_added_raw, listing_url, page_no, card_pos FROM f
WHERE offer_id NOT IN (SELECT offer_id FROM seen WHERE offer_id IS NOT NULL)
ORDER BY listing_url, page_no, card_pos, offer_id LIMIT {cap}"""


def recent_offer_ids_sql(run_date: str = "2025-10-23", days: int = LOOKBACK_DAYS) -> str:
    return f"""
SELECT offer_id, max(scrap_date) AS last_scrap_date, count(DISTINCT scrap_date) AS n_loads
FROM offer_history
WHERE offer_id IS NOT NULL AND scrap_date >= DATE '{run_date}' - INTERVAL {days} DAY
  AND scrap_date < DATE '{run_date}'
GROUP BY 1"""


DETAIL_FETCH_FAILURES_SQL = """
SELECT url, count(*) AS n_attempts, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       max(scrap_date) AS scrap_date
FROM detail_pages GROUP BY 1 HAVING count(html) = 0"""
