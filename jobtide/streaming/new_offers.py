"""Continuous new-offer selection from the raw link stream.

An offer listed on day D is emitted when history holds no load of it in
``[D - 45, D)`` and this job did not emit it in that window. The emitted-ids
memory is Structured Streaming state keyed by offer id (the last emission
day and the listing position of the emitted row), expired by an event-time
timeout 45 days after the emission; the history check is a stream-static
join on each offer's load days. Output rows go to a file sink with
exactly-once commits; a row of the same day that comes earlier in listing
order (a day may span micro-batches) is emitted as a correction, and
:func:`read_emissions` keeps the earliest row per ``(offer_id, day)``.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from jobtide.functions.text import offer_id
from jobtide.operators.dedupe import first_per_key
from jobtide.schemas import RAW

LOOKBACK_DAYS = 45
EPOCH = dt.date(1970, 1, 1)

OUTPUT_SCHEMA = ("offer_id string, scrap_date date, url string, listing_url string, page_no int, card_pos int")
STATE_SCHEMA = "day long, listing_url string, page_no int, card_pos int"


def _emit(lookback: int):
    def step(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(frames), ignore_index=True)
        rows = rows.sort_values(["day", "listing_url", "page_no", "card_pos"], kind="mergesort")
        last = state.get if state.exists else None
        out = []
        for day, group in rows.groupby("day", sort=True):
            day = int(day)
            best = group.iloc[0]
            order = (best["listing_url"], int(best["page_no"]), int(best["card_pos"]))
            if last is not None and last[0] == day:
                if order < (last[1], last[2], last[3]):
                    last = (day, *order)
                    out.append((best, day))
                continue
            if bool(group["seen_in_history"].any()):
                continue
            if last is not None and day - last[0] <= lookback:
                continue
            last = (day, *order)
            out.append((best, day))
        if last is not None:
            state.update(last)
            expire = (last[0] + lookback + 1) * 86400 * 1000
            state.setTimeoutTimestamp(max(expire, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame({
                "offer_id": [key[0]] * len(out),
                "scrap_date": [EPOCH + dt.timedelta(days=int(d)) for _, d in out],
                "url": [b["url"] for b, _ in out],
                "listing_url": [b["listing_url"] for b, _ in out],
                "page_no": [int(b["page_no"]) for b, _ in out],
                "card_pos": [int(b["card_pos"]) for b, _ in out],
            })

    return step


def history_load_days(history: DataFrame) -> DataFrame:
    """Per offer id, the sorted list of days it was loaded (a few per offer)."""
    return history.where(F.col("offer_id").isNotNull()).groupBy("offer_id") \
        .agg(F.array_sort(F.collect_set("scrap_date")).alias("load_days"))


def start_new_offers(spark: SparkSession, raw_dir: str, history: DataFrame, sink_dir: str, checkpoint: str,
                     lookback: int = LOOKBACK_DAYS, max_files_per_trigger: int | None = None) -> None:
    """Process every raw file landed so far, appending emissions to ``sink_dir``."""
    reader = spark.readStream.schema(RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.parquet(raw_dir)
    keyed = raw.withColumn("offer_id", offer_id(F.col("url"))).where(F.col("offer_id").isNotNull())
    # The static side is aggregated once per run and stored, not re-aggregated every micro-batch.
    load_days_dir = f"{checkpoint.rstrip('/')}_history_load_days"
    history_load_days(history).write.mode("overwrite").parquet(load_days_dir)
    joined = keyed.join(spark.read.parquet(load_days_dir), "offer_id", "left")
    lo = F.date_sub(F.col("scrap_date"), lookback)
    seen = F.coalesce(F.exists(F.col("load_days"), lambda d: (d >= lo) & (d < F.col("scrap_date"))), F.lit(False))
    events = joined.select(
        "offer_id", "url", "listing_url", "page_no", "card_pos",
        F.datediff(F.col("scrap_date"), F.lit(EPOCH)).cast("long").alias("day"),
        seen.alias("seen_in_history"),
        F.col("scrap_date").cast("timestamp").alias("event_time"),
    ).withWatermark("event_time", "2 days")
    emitted = events.groupBy("offer_id").applyInPandasWithState(
        _emit(lookback), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    query = (
        emitted.writeStream.format("parquet").outputMode("append")
        .option("path", sink_dir).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_emissions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per emission: the earliest listed row of the offer on its day."""
    rows = spark.read.schema(OUTPUT_SCHEMA).parquet(sink_dir)
    first = first_per_key(rows, ["offer_id", "scrap_date"], ["listing_url", "page_no", "card_pos"], ["url"])
    return first.select("offer_id", "scrap_date", "url")


def new_offers_batch(raw: DataFrame, history: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """The same emissions computed in batch over all days (for checks and backfills).

    Day-by-day the emission rule is sequential per offer, so this walks each
    offer's listed days in order inside one grouped pandas step; an offer's
    listed days are few.
    """
    keyed = raw.withColumn("offer_id", offer_id(F.col("url"))).where(F.col("offer_id").isNotNull())
    firsts = first_per_key(keyed, ["offer_id", "scrap_date"], ["listing_url", "page_no", "card_pos"], ["url"])
    joined = firsts.join(history_load_days(history), "offer_id", "left")
    lo = F.date_sub(F.col("scrap_date"), lookback)
    seen = F.coalesce(F.exists(F.col("load_days"), lambda d: (d >= lo) & (d < F.col("scrap_date"))), F.lit(False))
    days = joined.select("offer_id", "scrap_date", "url", seen.alias("seen"))

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("scrap_date")
        last, keep = None, []
        for oid, d, url, seen in pdf[["offer_id", "scrap_date", "url", "seen"]].itertuples(index=False):
            if not seen and (last is None or (d - last).days > lookback):
                keep.append((oid, d, url))
                last = d
        return pd.DataFrame(keep, columns=["offer_id", "scrap_date", "url"])

    return days.groupBy("offer_id").applyInPandas(walk, "offer_id string, scrap_date date, url string")


# The emission rule stated in DuckDB SQL: per offer, the first listed day with no history load
# in the 45 days before it, then repeatedly the first such day more than 45 days after the last.
NEW_OFFERS_SQL = r"""WITH RECURSIVE k AS (SELECT regexp_extract(url, ',oferta,(\d+)', 1) AS offer_id, scrap_date, url, listing_url, page_no, card_pos
                     FROM raw_listings),
f AS (SELECT * FROM k WHERE offer_id <> ''
      QUALIFY row_number() OVER (PARTITION BY offer_id, scrap_date ORDER BY listing_url, page_no, card_pos) = 1),
e AS (SELECT f.* FROM f WHERE NOT EXISTS (
        SELECT 1 FROM offer_history h WHERE h.offer_id = f.offer_id
          AND h.scrap_date >= f.scrap_date - INTERVAL 45 DAY AND h.scrap_date < f.scrap_date)),
em(offer_id, scrap_date) AS (
  SELECT offer_id, min(scrap_date) FROM e GROUP BY 1
  UNION ALL
  SELECT offer_id, scrap_date FROM (
    SELECT e.offer_id, e.scrap_date,
           row_number() OVER (PARTITION BY e.offer_id ORDER BY e.scrap_date) AS rn
    FROM em JOIN e ON e.offer_id = em.offer_id AND e.scrap_date > em.scrap_date + INTERVAL 45 DAY)
  WHERE rn = 1)
SELECT em.offer_id, em.scrap_date::DATE AS scrap_date, f.url FROM em JOIN f USING (offer_id, scrap_date)"""
