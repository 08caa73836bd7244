"""Refresh every current-offer report from one materialised table of current offers.

Computing current offers is the one shuffle most reports share. A refresh
writes them once to the shared checkpoint folder and hands that table to
each report, so the refresh costs one history shuffle instead of one per
report; each report is then written as its own Parquet folder. The summary
table crosses region, specialisation, seniority and work mode, with all
subtotals.
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.ranking import exact_quantiles, scratch_folder
from jobtide.plans import reports
from jobtide.plans.reports import CURRENT_SQL

SUMMARY_BY = ["location_region", "specialization_general", "position_level", "work_mode"]


def current_offer_reports() -> dict:
    """The report functions that accept a materialised ``current`` table."""
    return {
        name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and "current" in inspect.signature(fn).parameters
    }


def refresh_dashboard(history: DataFrame, out_dir: str, names: list[str] | None = None) -> list[str]:
    """Write the chosen current-offer reports (default all) under ``out_dir/<name>``; returns their names."""
    spark = history.sparkSession
    path = scratch_folder(spark, "current")
    reports.materialize_current_offers(history, path)
    current = spark.read.parquet(path)
    chosen = current_offer_reports()
    if names is not None:
        chosen = {n: chosen[n] for n in names}
    for name, fn in chosen.items():
        fn(history, current=current).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    return sorted(chosen)


def market_summary(history: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current offers and their salaries for every combination of the ``SUMMARY_BY`` columns and every subset of them.

    ``grouped_by`` names the columns of a row's subset; the others are NULL,
    while a NULL inside the subset is a value of its own. Offers are first
    counted by combination and salary, so what is expanded to 16 levels is far
    smaller than the history. Medians are exact at every level, the grand
    total included, and no level is gathered in one task.
    """
    current = current if current is not None else reports.current_offers(history, [*SUMMARY_BY, "salary_equiv_monthly"])
    cells = current.groupBy(*SUMMARY_BY, "salary_equiv_monthly").agg(F.count(F.lit(1)).alias("n"))
    subsets = [[c for i, c in enumerate(SUMMARY_BY) if chosen >> i & 1] for chosen in range(1 << len(SUMMARY_BY))]
    levels = cells.groupingSets([[*subset, "salary_equiv_monthly"] for subset in subsets], *SUMMARY_BY, "salary_equiv_monthly") \
        .agg(F.grouping_id().alias("level"), F.sum("n").alias("n")).checkpoint()
    group = ["level", *SUMMARY_BY]
    paid = F.when(F.col("salary_equiv_monthly").isNotNull(), F.col("n"))
    totals = levels.groupBy(*group).agg(
        F.sum("n").alias("n_offers"), F.coalesce(F.sum(paid), F.lit(0)).alias("n_paid"),
        (F.sum(F.col("salary_equiv_monthly") * F.col("n")) / F.sum(paid)).alias("avg_monthly"))
    medians = exact_quantiles(levels, group, "salary_equiv_monthly", {"median_monthly": 0.5}, times="n") \
        .select(F.struct(*group).alias("of"), "median_monthly")
    bits = {c: 1 << (len(SUMMARY_BY) - i) for i, c in enumerate(SUMMARY_BY)}  # set where the column is left out
    grouped_by = F.concat_ws(",", *[F.when(F.col("level").bitwiseAND(bit) == 0, F.lit(c)) for c, bit in bits.items()])
    return totals.join(medians, F.struct(*group).eqNullSafe(F.col("of")), "left") \
        .select(grouped_by.alias("grouped_by"), *SUMMARY_BY, "n_offers", "n_paid", "avg_monthly", "median_monthly")


def refresh_summary(history: DataFrame, table_dir: str) -> DataFrame:
    """Replace the summary table stored in ``table_dir`` as a whole and read it back.

    The new rows are worked out and stored elsewhere first. A refresh that
    fails leaves the previous one in place, and the replacement itself only copies a small table.
    """
    spark = history.sparkSession
    folder = scratch_folder(spark, "summary")
    market_summary(history).write.parquet(folder)
    spark.read.parquet(folder).coalesce(1).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


_LEVELS = [[c for i, c in enumerate(SUMMARY_BY) if chosen >> i & 1] for chosen in range(1 << len(SUMMARY_BY))]
MARKET_SUMMARY_SQL = CURRENT_SQL + "\nUNION ALL\n".join(
    f"SELECT '{','.join(level)}' AS grouped_by, "
    + ", ".join(c if c in level else f"NULL::VARCHAR AS {c}" for c in SUMMARY_BY)
    + ", count(*) AS n_offers, count(salary_equiv_monthly) AS n_paid, avg(salary_equiv_monthly) AS avg_monthly, "
    "median(salary_equiv_monthly) AS median_monthly FROM cur"
    + (f" GROUP BY {', '.join(level)}" if level else "")
    for level in _LEVELS)
