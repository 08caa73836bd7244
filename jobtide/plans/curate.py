"""Curation: enriched offers -> the 26 typed columns of the history table.

Curation is a pure projection: one output row per input row, no shuffle and
no Python worker, so it runs inside whole-stage codegen at scan speed and
scales linearly with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import vocab
from jobtide.functions.dates import parse_date_added, parse_valid_until
from jobtide.functions.labels import LABEL_RULES, classify, rank_position
from jobtide.functions.location import extract_city, extract_region
from jobtide.functions.salary import salary_columns
from jobtide.functions.specialization import classify_specialization
from jobtide.functions.text import clean_company_name, offer_id, offer_id_or_empty
from jobtide.schemas import CURATED_COLUMNS, PAGE_FIELDS


def _run_date_column(run_date) -> Column:
    if run_date is None:
        return F.col("scrap_date").cast("date")
    if isinstance(run_date, Column):
        return run_date
    return F.lit(str(run_date)).cast("date")


def curate_offers(enriched: DataFrame, run_date=None, strict: bool = False, label_rules: dict | None = None) -> DataFrame:
    """Normalise enriched offers into the curated schema.

    ``run_date`` (a date, ISO string or Column) is the day each row is curated
    as of: it decides deadline years and stamps ``scrap_date``. By default each
    row uses its own ``scrap_date``. ``strict`` selects the corrected rules for
    dates, unknown pay periods, junior titles, cities and regions.
    ``label_rules`` replaces the rules of the columns it names (see
    ``LABEL_RULES``), so a new label needs no change here; a seniority level without a rank gets NULL.
    """
    rules = LABEL_RULES | ({"position_level": vocab.POSITION_LEVEL_RULES_STRICT} if strict else {}) | (label_rules or {})
    run = _run_date_column(run_date)
    sal = salary_columns(F.col("salary_raw"), F.col("salary_unit_raw"), strict)
    staged = enriched.select(
        offer_id_or_empty(F.col("url")).alias("offer_id"),
        F.col("job_title"),
        clean_company_name(F.col("company_name")).alias("company_name"),
        *[classify(F.col(c), rules[c]).alias(c) for c in ("contract_type", "work_schedule", "position_level", "work_mode")],
        F.col("responsibilities_list"),
        F.col("requirements_mandatory"),
        F.col("requirements_optional"),
        F.col("technologies_required"),
        F.col("technologies_optional"),
        F.col("url"),
        parse_valid_until(F.col("valid_until_raw"), run, strict).alias("valid_until"),
        parse_date_added(F.col("date_added_raw"), strict).alias("date_added"),
        *[c.alias(n) for n, c in sal.items()],
        extract_city(F.col("location"), strict).alias("location_city"),
        extract_region(F.col("location"), strict).alias("location_region"),
        classify_specialization(F.col("specialization")).alias("specialization_general"),
        run.alias("scrap_date"),
    )
    ranked = staged.withColumn("position_rank", rank_position(F.col("position_level")))
    return ranked.select(*CURATED_COLUMNS)


def quarantine_reasons(enriched: DataFrame) -> DataFrame:
    """One row per distinct (offer_id, scrap_date) with its copy count and a validation reason.

    'id_mismatch' when the offer id is not the id in the URL; 'no_page_fields'
    when all sixteen page fields are NULL (an error page); else 'ok'. Rows with
    the same key are copies, so one is kept; the count is combined map-side.
    """
    all_null = F.lit(True)
    for c in PAGE_FIELDS:
        all_null = all_null & F.col(c).isNull()
    url_id = offer_id(F.col("url"))
    keyed = enriched.groupBy("offer_id", "scrap_date").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.first(url_id, ignorenulls=False).alias("_url_id"),
        F.max(all_null.cast("int")).alias("_all_null"),
    )
    reason = (
        F.when(F.col("_url_id").isNull() | (F.col("_url_id") != F.col("offer_id")), "id_mismatch")
        .when(F.col("_all_null") == 1, "no_page_fields")
        .otherwise("ok")
    )
    return keyed.select("offer_id", "scrap_date", "n_copies", reason.alias("reason"))


QUARANTINE_BAD_OFFERS_SQL = """
SELECT offer_id, scrap_date, count(*) AS n_copies,
  CASE WHEN any_value(nullif(regexp_extract(url, ',oferta,(\\d+)', 1), '')) IS NULL
         OR any_value(nullif(regexp_extract(url, ',oferta,(\\d+)', 1), '')) <> offer_id THEN 'id_mismatch'
       WHEN bool_and(job_title IS NULL AND company_name IS NULL AND salary_raw IS NULL AND salary_unit_raw IS NULL
         AND valid_until_raw IS NULL AND location IS NULL AND contract_type IS NULL AND work_schedule IS NULL
         AND position_level IS NULL AND work_mode IS NULL AND specialization IS NULL
         AND responsibilities_list IS NULL AND requirements_mandatory IS NULL AND requirements_optional IS NULL
         AND technologies_required IS NULL AND technologies_optional IS NULL) THEN 'no_page_fields'
       ELSE 'ok' END AS reason
FROM enriched_offers GROUP BY 1, 2"""
