"""Multi-day load scenarios for the partitioned history table."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from jobtide.schemas import CURATED, LISTING_PAGES
from jobtide.sources import history as hist

D1, D2, D3 = dt.date(2025, 10, 20), dt.date(2025, 10, 21), dt.date(2025, 10, 22)


def _rows(spark, pairs):
    base = spark.createDataFrame([(o, d) for o, d in pairs], "offer_id string, scrap_date date")
    cols = []
    for f in CURATED.fields:
        if f.name in ("offer_id", "scrap_date"):
            cols.append(F.col(f.name))
        elif f.name == "work_mode":
            cols.append(F.lit("remote").alias("work_mode"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return base.select(*cols)


def _name():
    return f"jobs_test.h_{uuid.uuid4().hex[:8]}"


def _content(spark, name):
    return sorted((r["offer_id"], r["scrap_date"]) for r in spark.table(name).collect())


def test_first_load_rerun_and_other_days(spark, scratch_dir):
    name = _name()
    loc = os.path.join(scratch_dir, "history")
    hist.load_days(spark, _rows(spark, [("1", D1), ("2", D2)]), name, loc)
    assert hist.is_partitioned_by_scrap_date(spark, name)
    assert _content(spark, name) == [("1", D1), ("2", D2)]
    batch = _rows(spark, [("3", D2), ("3", D2), ("9", D3)])
    hist.load_days(spark, batch, name, days=[D2])
    once = _content(spark, name)
    assert once == [("1", D1), ("3", D2), ("3", D2)]
    hist.load_days(spark, batch, name, days=[D2])
    assert _content(spark, name) == once
    hist.load_days(spark, _rows(spark, []), name, days=[D1])
    assert _content(spark, name) == once


def test_extra_and_missing_columns(spark, scratch_dir):
    name = _name()
    hist.load_days(spark, _rows(spark, [("1", D1)]), name, os.path.join(scratch_dir, "h"))
    batch = spark.createDataFrame([("7", D2, "junk")], "offer_id string, scrap_date date, extra string")
    hist.load_days(spark, batch, name, days=[D2])
    t = spark.table(name)
    assert "extra" not in t.columns
    row = t.where(F.col("offer_id") == "7").first()
    assert row["work_mode"] is None and row["scrap_date"] == D2


def test_unpartitioned_table_is_refused_then_migrated(spark, scratch_dir):
    name = _name()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    data = _rows(spark, [("1", D1), ("1", D1), ("2", D2)])
    data.write.format("parquet").option("path", os.path.join(scratch_dir, "flat")).saveAsTable(name)
    with pytest.raises(hist.NotPartitionedError):
        hist.load_days(spark, _rows(spark, [("5", D3)]), name, days=[D3])
    assert _content(spark, name) == [("1", D1), ("1", D1), ("2", D2)]
    hist.migrate_to_partitioned(spark, name)
    assert hist.is_partitioned_by_scrap_date(spark, name)
    assert _content(spark, name) == [("1", D1), ("1", D1), ("2", D2)]
    assert not spark.catalog.tableExists(name + "__staging")
    hist.load_days(spark, _rows(spark, [("5", D3)]), name, days=[D3])
    assert _content(spark, name) == [("1", D1), ("1", D1), ("2", D2), ("5", D3)]
    summary = hist.load_summary(spark, name).first()
    assert (summary["n_rows"], summary["n_partitions"]) == (4, 3)
    assert summary["last_modified"] is not None


@pytest.mark.parametrize("step", ["_copy_to_staging", "_rebuild_from_staging", "_drop_staging"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_migration_can_be_repeated(spark, scratch_dir, monkeypatch, step, after):
    name = _name()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    _rows(spark, [("1", D1), ("1", D1), ("2", D2)]).write.format("parquet").option("path", os.path.join(scratch_dir, "flat")).saveAsTable(name)
    run = getattr(hist, step)

    def stopped(*args):
        if after:
            run(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(hist, step, stopped)
    with pytest.raises(KeyboardInterrupt):
        hist.migrate_to_partitioned(spark, name)
    monkeypatch.setattr(hist, step, run)
    hist.migrate_to_partitioned(spark, name)
    assert hist.is_partitioned_by_scrap_date(spark, name)
    assert _content(spark, name) == [("1", D1), ("1", D1), ("2", D2)]
    assert not spark.catalog.tableExists(name + "__staging")


def _card(i):
    return f'<div data-test="default-offer"><a data-test="link-offer-title" href="/j,oferta,{i}">Job {i}</a></div>'


def _detail(title):
    return (f'<h1 data-scroll-id="job-title">{title}</h1><div data-test="text-earningAmount">9 000 zł</div>'
            '<li data-test="sections-benefit-workplaces">Kraków (małopolskie)</li>')


def test_run_day_scenarios(spark, scratch_dir):
    from jobtide.plans.daily import run_day

    name = _name()
    listing = spark.createDataFrame(
        [(1, D3, "https://jobs.example.com/praca", 1, dt.datetime(2025, 10, 23, 0, 30), _card(1) + _card(2)),
         (2, D3, "https://jobs.example.com/praca", 2, dt.datetime(2025, 10, 23, 0, 31), "<p>end</p>")],
        LISTING_PAGES)
    details = spark.createDataFrame(
        [(1, "https://jobs.example.com/j,oferta,1", D3, dt.datetime(2025, 10, 23, 1), _detail("A")),
         (2, "https://jobs.example.com/j,oferta,2", D3, dt.datetime(2025, 10, 23, 1), None)],
        "fetch_id long, url string, scrap_date date, fetched_at timestamp_ntz, html string")
    hist.load_days(spark, _rows(spark, [("2", D1)]), name, os.path.join(scratch_dir, "hist"))
    stages = os.path.join(scratch_dir, "stages")
    counts = run_day(spark, listing, details, name, stages, D3)
    assert counts["enriched"] == 1
    assert (counts["new_offers"], counts["dropped_no_page"]) == (1, 0)
    first = _content(spark, name)
    assert first == [("1", D3), ("2", D1)]
    row = spark.table(name).where(F.col("offer_id") == "1").first()
    assert (row["job_title"], row["location_city"], row["salary_min"]) == ("A", "Kraków", 9000.0)
    run_day(spark, listing, details, name, stages, D3)
    assert _content(spark, name) == first
    empty = listing.withColumn("html", F.lit("<p>nothing</p>"))
    counts = run_day(spark, empty, details, name, stages, D3)
    assert counts["loaded"] == 0
    assert (counts["pages"], counts["cards"], counts["raw_urls"], counts["unique_ids"]) == (2, 0, 0, 0)
    assert _content(spark, name) == first
    assert spark.read.parquet(os.path.join(stages, "enriched", f"day={D3}")).count() == 0


def test_run_counts_of_a_day_without_cards(spark):
    from jobtide.plans.daily import FUNNEL, run_counts
    from jobtide.schemas import DETAIL_PAGES, RAW

    listing = spark.createDataFrame([(1, D3, "https://jobs.example.com/praca", 1, dt.datetime(2025, 10, 23), "<p>end</p>")], LISTING_PAGES)
    counts = run_counts(spark, listing, spark.createDataFrame([], DETAIL_PAGES), spark.createDataFrame([], RAW), _rows(spark, [("1", D1)]), D3)
    assert {r["stage"]: r["n"] for r in counts.collect()} == {stage: int(stage == "pages") for stage in FUNNEL}


def test_stage_writers(spark, scratch_dir):
    from jobtide.plans.daily import write_curated, write_quarantine
    from jobtide.sources.stages import read_table
    from tests.conftest import tables_dir

    enriched = read_table(spark, tables_dir("odd"), "enriched_offers")
    counts = write_quarantine(enriched, os.path.join(scratch_dir, "ok"), os.path.join(scratch_dir, "bad"))
    keys = enriched.select("offer_id", "scrap_date").distinct().count()
    assert sum(counts.values()) == keys
    accepted = spark.read.parquet(os.path.join(scratch_dir, "ok"))
    assert accepted.count() == counts["ok"] == accepted.select("offer_id", "scrap_date").distinct().count()
    write_curated(enriched, os.path.join(scratch_dir, "curated"))
    days = spark.read.parquet(os.path.join(scratch_dir, "curated"))
    assert days.count() == enriched.count()
    assert days.where(F.col("day") != F.col("scrap_date")).count() == 0
    before = sorted(tuple(r) for r in days.where(F.col("scrap_date") != D3).select("offer_id", "scrap_date").collect())
    write_curated(enriched.where(F.col("scrap_date") == D3), os.path.join(scratch_dir, "curated"))
    again = spark.read.parquet(os.path.join(scratch_dir, "curated"))
    assert again.count() == enriched.count()
    after = sorted(tuple(r) for r in again.where(F.col("scrap_date") != D3).select("offer_id", "scrap_date").collect())
    assert after == before
