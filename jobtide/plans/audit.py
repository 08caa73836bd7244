"""Checks of the stored stages: history against its source, rules on curated rows, daily volumes.

Each check returns the rows to act on. Its ``write_*`` function also stores
the counts that a daily log needs, and ``warn_of_volumes`` logs alerts.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.functions.labels import rank_position
from jobtide.functions.text import offer_id
from jobtide.functions.vocab import POSITION_RANKS
from jobtide.operators.selection import LOOKBACK_DAYS
from jobtide.plans.curate import curate_offers
from jobtide.schemas import CURATED, ENRICHED_COLUMNS

log = logging.getLogger(__name__)
KEY = ["offer_id", "scrap_date"]
TERMS = sorted((f for f in CURATED.fields if f.name not in KEY), key=lambda f: f.name)


# ---------------------------------------------------------------- history against the enriched stage

def _comparable(rows: DataFrame, name: str) -> DataFrame:
    """One row per key with its other columns; lists travel as digests, as they make up most of a row."""
    columns = [F.md5(F.to_json(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in TERMS]
    packed = rows.select(*KEY, F.struct(*columns).alias(name))
    return packed.groupBy(*KEY).agg(F.first(name).alias(name))


def _differs(field: T.StructField) -> Column:
    expected, loaded = F.col(f"expected.{field.name}"), F.col(f"loaded.{field.name}")
    if isinstance(field.dataType, T.DoubleType):
        near = F.abs(expected - loaded) <= 1e-9 * F.greatest(F.abs(expected), F.abs(loaded))
        return ~F.coalesce(near, expected.isNull() & loaded.isNull())
    return ~expected.eqNullSafe(loaded)


def compare_history(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """``(offer_id, scrap_date, status, differing_columns)`` of every offer and day in either table.

    Enriched rows are curated first, as a load would do. ``status`` is
    'missing' (not in history), 'extra' (only there), 'differs' or 'agrees'.
    Copies count once, and enriched rows whose id isn't the one in their URL
    are left out, as no load can give them that key.
    """
    keyed = enriched.where(offer_id(F.col("url")) == F.col("offer_id")).select(*ENRICHED_COLUMNS)
    expected, loaded = _comparable(curate_offers(keyed), "expected"), _comparable(history, "loaded")
    both = expected.join(loaded, KEY, "full")
    differing = F.array_compact(F.array(*[F.when(_differs(f), F.lit(f.name)) for f in TERMS]))
    status = F.when(F.col("loaded").isNull(), "missing").when(F.col("expected").isNull(), "extra") \
        .when(F.size(differing) > 0, "differs").otherwise("agrees")
    return both.select(*KEY, status.alias("status"), F.when(status == "differs", differing).alias("differing_columns"))


def verify_history(enriched: DataFrame, history: DataFrame, report_dir: str) -> DataFrame:
    """The disagreements of :func:`compare_history`.

    Replaces two tables in ``report_dir``: ``pairs`` with every offer and day,
    and ``counts`` per day and status, which says what days to backfill.
    """
    pairs_dir = f"{report_dir.rstrip('/')}/pairs"
    compare_history(enriched, history).write.mode("overwrite").parquet(pairs_dir)
    pairs = enriched.sparkSession.read.parquet(pairs_dir)
    pairs.groupBy("scrap_date", "status").agg(F.count(F.lit(1)).alias("n")) \
        .write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/counts")
    return pairs.where("status != 'agrees'")


# ---------------------------------------------------------------- rules on curated rows

def _row_rules() -> dict[str, Column]:
    """Rules that one row can break; NULL breaks nothing."""
    level, low, high = F.col("position_level"), F.col("salary_min"), F.col("salary_max")
    salary_type = F.when(low.isNull(), "none").when(low == high, "single").otherwise("range")
    return {
        "deadline_before_posting": F.col("valid_until") < F.col("date_added"),
        "id_mismatch": ~F.col("offer_id").eqNullSafe(offer_id(F.col("url"))),
        "no_title": F.coalesce(F.col("job_title").rlike(r"^[\s\x1C-\x1F\x85\p{Z}]*$"), F.lit(True)),
        "posted_after_load": F.col("date_added") > F.col("scrap_date"),
        "rank_mismatch": ~F.coalesce(level.isin("unknown", *POSITION_RANKS), F.lit(False))
        | ~F.col("position_rank").eqNullSafe(rank_position(level)),
        "salary_type_mismatch": ~F.col("salary_type").eqNullSafe(salary_type),
    }


def check_history_quality(history: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """``(offer_id, scrap_date, broken_rules)`` of every load that breaks a rule.

    Besides the rules on single rows: 'duplicate' for a key with several rows,
    'reloaded_early' for an offer with another load up to ``lookback`` days before.
    All rules are judged in one pass; only keys and rule names are shuffled.
    """
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in _row_rules().items()]))
    loads = history.select(*KEY, broken.alias("broken")).repartition("offer_id").groupBy(*KEY) \
        .agg(F.count(F.lit(1)).alias("copies"), F.first("broken").alias("broken"))
    day = F.unix_date("scrap_date")
    before = Window.partitionBy("offer_id").orderBy(day).rangeBetween(-lookback, -1)
    of_loads = F.array_compact(F.array(F.when(F.col("copies") > 1, F.lit("duplicate")),
                                       F.when(F.count(F.lit(1)).over(before) > 0, F.lit("reloaded_early"))))
    return loads.select(*KEY, F.array_sort(F.concat("broken", of_loads)).alias("broken_rules")).where(F.size("broken_rules") > 0)


def write_quality_report(history: DataFrame, report_dir: str, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """The rows of :func:`check_history_quality`, stored in ``report_dir/offers``; ``report_dir/failures`` counts them per day and rule."""
    offers_dir = f"{report_dir.rstrip('/')}/offers"
    check_history_quality(history, lookback).write.mode("overwrite").parquet(offers_dir)
    offers = history.sparkSession.read.parquet(offers_dir)
    offers.select("scrap_date", F.explode("broken_rules").alias("rule")).groupBy("scrap_date", "rule").agg(F.count(F.lit(1)).alias("n")) \
        .write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/failures")
    return offers


# ---------------------------------------------------------------- daily volumes

def watch_daily_volumes(raw: DataFrame, enriched: DataFrame, history: DataFrame, days: int = 7, factor: float = 2) -> DataFrame:
    """``(stage, scrap_date, n_offers, expected, status)`` for every stage and calendar day.

    ``expected`` is the median of the ``days`` days before. A day without
    offers is 'missing', one ``factor`` times below or above it 'low' or
    'high', any other 'ok'. Only one row per stage and day goes through the window.
    """
    stages = {"raw": raw.select(offer_id(F.col("url")).alias("offer_id"), "scrap_date"),
              "enriched": enriched.select("offer_id", "scrap_date"), "history": history.select("offer_id", "scrap_date")}
    seen = None
    for stage, offers in stages.items():
        daily = offers.groupBy("scrap_date").agg(F.countDistinct("offer_id").alias("n_offers")).withColumn("stage", F.lit(stage))
        seen = daily if seen is None else seen.union(daily)
    seen = seen.where("scrap_date is not null")
    calendar = seen.agg(F.min("scrap_date").alias("first"), F.max("scrap_date").alias("last")).where("first is not null") \
        .select(F.explode(F.sequence("first", "last")).alias("scrap_date")) \
        .select(F.explode(F.lit(list(stages))).alias("stage"), "scrap_date")
    complete = calendar.join(seen, ["stage", "scrap_date"], "left").fillna(0, ["n_offers"])
    before = Window.partitionBy("stage").orderBy("scrap_date").rowsBetween(-days, -1)
    recent = F.array_sort(F.collect_list("n_offers").over(before))
    middle = (F.get(recent, F.floor((F.size(recent) - 1) / 2).cast("int")) + F.get(recent, F.floor(F.size(recent) / 2).cast("int"))) / 2
    expected = F.when(F.size(recent) > 0, middle)
    placed = complete.select("stage", "scrap_date", "n_offers", expected.alias("expected"))
    status = F.when(F.col("n_offers") == 0, "missing").when(F.col("n_offers") * factor < F.col("expected"), "low") \
        .when(F.col("n_offers") > factor * F.col("expected"), "high").otherwise("ok")
    return placed.withColumn("status", status)


def warn_of_volumes(volumes: DataFrame) -> int:
    """Log one warning per row of :func:`watch_daily_volumes` that isn't 'ok'; returns their number."""
    alerts = 0
    for row in volumes.where("status != 'ok'").orderBy("scrap_date", "stage").toLocalIterator():
        log.warning("%s on %s: %s, %d offers, %s expected", row.stage, row.scrap_date, row.status, row.n_offers, row.expected)
        alerts += 1
    return alerts


def verify_history_sql(curated: str) -> str:
    """The disagreements in DuckDB SQL, given the statement that curates ``enriched_offers``."""
    def differs(f: T.StructField) -> str:
        if isinstance(f.dataType, T.DoubleType):
            return f"NOT coalesce(abs(e.{f.name} - l.{f.name}) <= 1e-9 * greatest(abs(e.{f.name}), abs(l.{f.name})), " \
                   f"e.{f.name} IS NULL AND l.{f.name} IS NULL)"
        return f"e.{f.name} IS DISTINCT FROM l.{f.name}"

    names = ", ".join(f"CASE WHEN {differs(f)} THEN '{f.name}' END" for f in TERMS)
    return f"""
WITH curated AS ({curated}),
e AS (SELECT * FROM curated WHERE (offer_id, scrap_date) IN (
        SELECT (offer_id, scrap_date) FROM enriched_offers WHERE regexp_extract(url, ',oferta,(\\d+)', 1) = offer_id)
      QUALIFY row_number() OVER (PARTITION BY offer_id, scrap_date) = 1),
l AS (SELECT * FROM offer_history QUALIFY row_number() OVER (PARTITION BY offer_id, scrap_date) = 1),
b AS (SELECT coalesce(e.offer_id, l.offer_id) AS offer_id, coalesce(e.scrap_date, l.scrap_date) AS scrap_date,
             CASE WHEN l.offer_id IS NULL THEN 'missing' WHEN e.offer_id IS NULL THEN 'extra' ELSE 'differs' END AS status,
             list_filter([{names}], lambda x: x IS NOT NULL) AS names
      FROM e FULL JOIN l ON e.offer_id = l.offer_id AND e.scrap_date = l.scrap_date)
SELECT offer_id, scrap_date, status, CASE WHEN status = 'differs' THEN names END AS differing_columns
FROM b WHERE status <> 'differs' OR len(names) > 0"""


CHECK_HISTORY_QUALITY_SQL = r"""
WITH g AS (SELECT *, count(*) OVER (PARTITION BY offer_id, scrap_date) AS copies FROM offer_history
           QUALIFY row_number() OVER (PARTITION BY offer_id, scrap_date) = 1),
r AS (SELECT offer_id, scrap_date, list_filter([
  CASE WHEN valid_until < date_added THEN 'deadline_before_posting' END,
  CASE WHEN copies > 1 THEN 'duplicate' END,
  CASE WHEN url IS NULL OR regexp_extract(url, ',oferta,(\d+)', 1) <> offer_id THEN 'id_mismatch' END,
  CASE WHEN job_title IS NULL OR regexp_full_match(job_title, '[\s\p{Z}]*') THEN 'no_title' END,
  CASE WHEN date_added > scrap_date THEN 'posted_after_load' END,
  CASE WHEN position_level NOT IN ('unknown', 'intern', 'junior', 'mid', 'senior', 'expert', 'manager', 'director')
         OR position_rank IS DISTINCT FROM nullif(list_position(
              ['intern', 'junior', 'mid', 'senior', 'expert', 'manager', 'director'], position_level), 0) THEN 'rank_mismatch' END,
  CASE WHEN EXISTS (SELECT 1 FROM offer_history h WHERE h.offer_id = g.offer_id
                    AND h.scrap_date BETWEEN g.scrap_date - 45 AND g.scrap_date - 1) THEN 'reloaded_early' END,
  CASE WHEN salary_type <> (CASE WHEN salary_min IS NULL THEN 'none' WHEN salary_min = salary_max THEN 'single' ELSE 'range' END)
       THEN 'salary_type_mismatch' END], lambda x: x IS NOT NULL) AS broken_rules FROM g)
SELECT * FROM r WHERE len(broken_rules) > 0"""

WATCH_DAILY_VOLUMES_SQL = r"""
WITH s AS (
  SELECT 'raw' AS stage, scrap_date, nullif(regexp_extract(url, ',oferta,(\d+)', 1), '') AS offer_id FROM raw_listings
  UNION ALL SELECT 'enriched', scrap_date, offer_id FROM enriched_offers
  UNION ALL SELECT 'history', scrap_date, offer_id FROM offer_history),
d AS (SELECT stage, scrap_date, count(DISTINCT offer_id) AS n FROM s GROUP BY 1, 2),
c AS (SELECT stage, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS scrap_date
      FROM (SELECT min(scrap_date) AS lo, max(scrap_date) AS hi FROM s), (SELECT DISTINCT stage FROM s)),
v AS (SELECT stage, scrap_date, coalesce(n, 0) AS n_offers FROM c LEFT JOIN d USING (stage, scrap_date)),
e AS (SELECT *, median(n_offers) OVER (PARTITION BY stage ORDER BY scrap_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS expected FROM v)
SELECT *, CASE WHEN n_offers = 0 THEN 'missing' WHEN n_offers < expected / 2 THEN 'low'
               WHEN n_offers > 2 * expected THEN 'high' ELSE 'ok' END AS status FROM e"""
