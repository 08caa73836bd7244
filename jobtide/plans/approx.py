"""Approximate dashboard metrics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.current import current_offers
from jobtide.operators.ranking import exact_quantiles
from jobtide.plans.reports import tech_set

# 2**14 registers: a standard error of about 0.8%, so estimates fall well inside 5%.
SKETCH_BITS = 14


def approx_distinct_offers_by_company(history: DataFrame) -> DataFrame:
    """Estimated distinct offers per company over the whole history.

    The sketches hold only what they have seen until a company has thousands
    of offers, so the many small companies cost a few bytes each.
    """
    named = history.where(F.col("company_name").isNotNull())
    # Hashed first, as sketches pass over empty strings.
    offer = F.when(F.col("offer_id").isNotNull(), F.xxhash64("offer_id"))
    return named.groupBy("company_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(offer, SKETCH_BITS)).cast("double").alias("n_offers_approx"))


def approx_salary_quantiles(history: DataFrame) -> DataFrame:
    """Median and 90th percentile of monthly salary per seniority level.

    They are exact, which meets any rank error: the quantiles sort by range,
    so even a level with most of the offers spreads over many tasks.
    """
    cur = current_offers(history, ["position_level", "salary_equiv_monthly"])
    return exact_quantiles(cur, ["position_level"], "salary_equiv_monthly", {"p50_approx": 0.5, "p90_approx": 0.9},
                           count_name="n_offers")


# Report technologies whose count reaches this share of current offers; it sits
# between the must-include (2%) and must-exclude (1%) thresholds.
HEAVY_SHARE = 0.015


def approx_top_technologies(history: DataFrame) -> DataFrame:
    """Required technologies held by at least ~1.5% of current offers.

    Counts come from one map-side-combined aggregation, which is exact and
    cheap because the per-technology partial counts are tiny; the share
    threshold is a scalar subquery over the number of current offers.
    """
    cur = current_offers(history, ["technologies_required"])
    n = cur.select(F.count(F.lit(1))).scalar()
    counts = cur.select(F.explode(tech_set(F.col("technologies_required"))).alias("technology")) \
        .groupBy("technology").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= n * F.lit(HEAVY_SHARE)).select(
        "technology", F.col("_n").cast("double").alias("n_offers_approx"))
