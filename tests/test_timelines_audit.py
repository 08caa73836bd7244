"""Audits, timelines, the summary table and technology stacks, against SQL and plain-Python versions."""

from __future__ import annotations

import itertools
import logging
import os
import random

import pytest
from pyspark.sql import functions as F

from jobtide import jobs
from jobtide.plans import audit, dashboard, timelines
from jobtide.plans.normalizers import CURATE_OFFERS_SQL
from jobtide.plans.stacks import technology_stacks
from jobtide.sources.stages import read_table
from tests.conftest import tables_dir
from tests.duckdb_check import assert_same

CASES = {
    "verify_history": audit.verify_history_sql(CURATE_OFFERS_SQL),
    "check_history_quality": audit.CHECK_HISTORY_QUALITY_SQL,
    "watch_daily_volumes": audit.WATCH_DAILY_VOLUMES_SQL,
    "refresh_dashboard": dashboard.MARKET_SUMMARY_SQL,
    "offer_versions": timelines.OFFER_VERSIONS_SQL,
    "employer_posting_cadence": timelines.EMPLOYER_POSTING_CADENCE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    tables = tables_dir(scale)
    assert_same(getattr(jobs, name)(spark, tables), tables, CASES[name])


def _stacks(offers: list[set[str]], need: float) -> dict[tuple[str, ...], int]:
    """Every set of three or more items that an offer holds, with its count, unless a larger set has the same count."""
    counts: dict[frozenset, int] = {}
    for offer in offers:
        for size in range(3, len(offer) + 1):
            for chosen in itertools.combinations(offer, size):
                counts[frozenset(chosen)] = counts.get(frozenset(chosen), 0) + 1
    return {tuple(sorted(s)): n for s, n in counts.items()
            if n >= need and not any(s < other and n == m for other, m in counts.items())}


@pytest.mark.parametrize("room", [3, 40, 10_000])
@pytest.mark.parametrize("percent", [1, 7.5])
def test_stacks_equal_every_closed_set(spark, room, percent):
    rng = random.Random(3)
    names = [f"t{i}" for i in range(11)]
    offers = [set(rng.sample(names[:rng.choice([6, 11])], rng.randrange(7))) for _ in range(260)]
    rows = [(str(i), None, [*offer, "", None, *list(offer)[:1]]) for i, offer in enumerate(offers)] + [("x", None, None)]
    history = spark.createDataFrame(rows, "offer_id string, scrap_date date, technologies_required array<string>") \
        .withColumn("scrap_date", F.lit("2025-06-01").cast("date"))
    got = technology_stacks(history, percent, room).collect()
    named = sum(bool(offer) for offer in offers)
    expected = _stacks(offers, percent * named / 100)
    assert len(got) == len(expected)
    assert {tuple(r.technologies): r.n_offers for r in got} == expected
    assert all(r.n_technologies == len(r.technologies) and abs(r.share - r.n_offers / named) < 1e-12 for r in got)


def test_stacks_of_the_tables_and_of_nothing(spark):
    tables = tables_dir("sf0.01")
    cur = jobs.current_offers(spark, tables).select("technologies_required").collect()
    offers = [{t for t in r[0] or [] if t} for r in cur]
    got = {tuple(r.technologies): r.n_offers for r in jobs.technology_stacks(spark, tables).collect()}
    assert got == _stacks(offers, sum(map(bool, offers)) / 100)
    assert technology_stacks(read_table(spark, tables, "offer_history").where("false")).count() == 0


def test_reports_are_stored_and_replaced(spark, scratch_dir, caplog):
    tables = tables_dir("odd")
    history, enriched = read_table(spark, tables, "offer_history"), read_table(spark, tables, "enriched_offers")
    for rows in (history, history.where("work_mode = 'remote'")):
        written = dashboard.refresh_summary(rows, os.path.join(scratch_dir, "summary"))
    assert {r.work_mode for r in written.where("grouped_by = 'work_mode'").collect()} == {"remote"}
    assert written.where("grouped_by = ''").count() == 1

    audit.verify_history(enriched, history, scratch_dir)
    counts = {(r.scrap_date, r.status): r.n for r in spark.read.parquet(os.path.join(scratch_dir, "counts")).collect()}
    assert sum(counts.values()) == spark.read.parquet(os.path.join(scratch_dir, "pairs")).count()

    broken = audit.write_quality_report(history, scratch_dir)
    failures = spark.read.parquet(os.path.join(scratch_dir, "failures")).agg(F.sum("n")).first()[0]
    assert failures == broken.agg(F.sum(F.size("broken_rules"))).first()[0]

    with caplog.at_level(logging.WARNING, logger="jobtide.plans.audit"):
        volumes = jobs.watch_daily_volumes(spark, tables)
    assert len(caplog.records) == volumes.where("status != 'ok'").count() > 0


def test_a_full_backfill_leaves_nothing_missing(spark):
    from jobtide.plans.curate import curate_offers

    enriched = read_table(spark, tables_dir("sf0.01"), "enriched_offers")
    statuses = audit.compare_history(enriched, curate_offers(enriched)).groupBy("status").count().collect()
    assert "agrees" in {r.status for r in statuses} <= {"agrees", "extra"}
