"""Offers and employers over time: dated versions of an offer's terms, and how regularly companies post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.dedupe import first_per_key

#: The terms whose change starts a new version of an offer.
TERMS = ["job_title", "company_name", "contract_type", "work_schedule", "position_level", "work_mode",
         "salary_min", "salary_max", "salary_period", "location_city", "valid_until"]


def offer_versions(history: DataFrame) -> DataFrame:
    """``(offer_id, version_no, valid_from, valid_to, n_loads, ...)`` with the terms of each version of every offer.

    Loads of an offer in day order form one version as long as no term
    changes; NULL equals NULL. ``valid_to`` is the day before the next version,
    NULL for the last one, so that a day lookup always finds one version.
    Copies of a load count once. The loads are shuffled once, by offer.
    """
    loads = history.where("offer_id is not null").select("offer_id", "scrap_date", F.struct(*TERMS).alias("terms")) \
        .repartition("offer_id").groupBy("offer_id", "scrap_date").agg(F.first("terms").alias("terms"))
    by_day = Window.partitionBy("offer_id").orderBy("scrap_date")
    changed = (F.row_number().over(by_day) == 1) | ~F.col("terms").eqNullSafe(F.lag("terms").over(by_day))
    versions = loads.withColumn("changed", changed.cast("int")) \
        .withColumn("version_no", F.sum("changed").over(by_day).cast("int")) \
        .groupBy("offer_id", "version_no") \
        .agg(F.min("scrap_date").alias("valid_from"), F.count(F.lit(1)).alias("n_loads"), F.first("terms").alias("terms"))
    following = F.lead("valid_from").over(Window.partitionBy("offer_id").orderBy("version_no"))
    return versions.select("offer_id", "version_no", "valid_from", F.date_sub(following, 1).alias("valid_to"), "n_loads", "terms.*")


def employer_posting_cadence(history: DataFrame) -> DataFrame:
    """``(company_name, week, n_first, median_gap_days)``: first-time offers of each company per week.

    An offer counts once, on its first day, for the company named then. The
    median gap between neighbouring offers is worked out from the number of
    offers per company and day: offers of one day are 0 days apart. So even a
    company with a third of all offers has no more rows here than there are days.
    """
    firsts = first_per_key(history.where("offer_id is not null"), ["offer_id"], ["scrap_date"], ["scrap_date", "company_name"])
    daily = firsts.where("company_name is not null").groupBy("company_name", "scrap_date").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("scrap_date").over(Window.partitionBy("company_name").orderBy("scrap_date"))
    placed = daily.withColumn("gap", F.datediff("scrap_date", before))
    gaps = F.explode(F.array(F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times")),
                             F.struct(F.col("gap").alias("days"), F.lit(1).cast("long").alias("times"))))
    medians = placed.select("company_name", gaps.alias("gap")).where("gap.days is not null and gap.times > 0") \
        .groupBy("company_name").agg(F.percentile("gap.days", F.lit(0.5), F.col("gap.times")).alias("median_gap_days"))
    weekly = daily.groupBy("company_name", F.trunc("scrap_date", "week").alias("week")).agg(F.sum("n").alias("n_first"))
    return weekly.join(medians, "company_name", "left").select("company_name", "week", "n_first", "median_gap_days")


OFFER_VERSIONS_SQL = f"""
WITH l AS (SELECT * FROM offer_history WHERE offer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY offer_id, scrap_date) = 1),
t AS (SELECT offer_id, scrap_date, {{{", ".join(f"'{c}': {c}" for c in TERMS)}}} AS terms FROM l),
c AS (SELECT *, row_number() OVER w = 1 OR terms IS DISTINCT FROM lag(terms) OVER w AS changed FROM t
      WINDOW w AS (PARTITION BY offer_id ORDER BY scrap_date)),
v AS (SELECT *, sum(changed::INT) OVER (PARTITION BY offer_id ORDER BY scrap_date) AS version_no FROM c),
g AS (SELECT offer_id, version_no, min(scrap_date) AS valid_from, count(*) AS n_loads, any_value(terms) AS terms FROM v GROUP BY 1, 2)
SELECT offer_id, version_no, valid_from, lead(valid_from) OVER (PARTITION BY offer_id ORDER BY version_no) - 1 AS valid_to, n_loads,
       {", ".join(f"terms.{c} AS {c}" for c in TERMS)} FROM g"""

EMPLOYER_POSTING_CADENCE_SQL = """
WITH f AS (SELECT offer_id, scrap_date, company_name FROM offer_history WHERE offer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY scrap_date) = 1),
g AS (SELECT *, scrap_date - lag(scrap_date) OVER (PARTITION BY company_name ORDER BY scrap_date, offer_id) AS gap
      FROM f WHERE company_name IS NOT NULL),
m AS (SELECT company_name, median(gap) AS median_gap_days FROM g GROUP BY 1)
SELECT company_name, date_trunc('week', scrap_date)::DATE AS week, count(*) AS n_first, any_value(median_gap_days) AS median_gap_days
FROM g JOIN m USING (company_name) GROUP BY 1, 2"""
