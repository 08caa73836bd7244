"""Streaming jobs on small inputs the tests land themselves, with restarts between waves."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from jobtide.schemas import LISTING_PAGES, RAW
from jobtide.streaming import listing_harvest
from jobtide.streaming.new_offers import new_offers_batch, read_emissions, start_new_offers
from jobtide.streaming.technology_counts import open_day_counts, start_technology_counts, technology_day_counts

D0 = dt.date(2025, 6, 1)
BASE = "https://jobs.example.com"


def _day(n):
    return D0 + dt.timedelta(days=n)


def _raw(spark, rows):
    return spark.createDataFrame(
        [("t", None, None, url, "L", page, pos, _day(d)) for url, page, pos, d in rows], RAW)


def test_new_offer_rules_stream_and_batch(spark, scratch_dir):
    history = spark.createDataFrame([("2", _day(0)), ("3", _day(-50))], "offer_id string, scrap_date date")
    waves = [
        [(f"{BASE}/a,oferta,1?x=2", 1, 5, 0)],
        # Day 0 continues in the next batch with a row earlier in listing order: the emission is corrected.
        [(f"{BASE}/a,oferta,1?x=1", 1, 1, 0), (f"{BASE}/b,oferta,2", 1, 6, 1), (f"{BASE}/c,oferta,3", 1, 7, 1),
         (f"{BASE}/b,oferta,2", 1, 0, 1), (f"{BASE}/about", 1, 2, 1),
         (f"{BASE}/a,oferta,1", 1, 0, 10), (f"{BASE}/b,oferta,2", 1, 0, 40)],
        [(f"{BASE}/a,oferta,1", 1, 0, 46), (f"{BASE}/a,oferta,1", 1, 0, 47), (f"{BASE}/b,oferta,2", 1, 0, 47)],
    ]
    landing, sink, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "ckpt"))
    for rows in waves:
        _raw(spark, rows).write.mode("append").parquet(landing)
        start_new_offers(spark, landing, history, sink, ckpt)
    got = sorted((r["offer_id"], r["scrap_date"], r["url"]) for r in read_emissions(spark, sink).collect())
    want = [
        ("1", _day(0), f"{BASE}/a,oferta,1?x=1"),
        ("1", _day(46), f"{BASE}/a,oferta,1"),
        ("2", _day(47), f"{BASE}/b,oferta,2"),
        ("3", _day(1), f"{BASE}/c,oferta,3"),
    ]
    assert got == want
    all_rows = _raw(spark, [r for w in waves for r in w])
    batch = sorted((r["offer_id"], r["scrap_date"], r["url"]) for r in new_offers_batch(all_rows, history).collect())
    assert batch == want


def test_technology_counts_with_late_and_repeated_rows(spark, scratch_dir):
    def rows(spec):
        return spark.createDataFrame(
            [(oid, _day(d), techs) for oid, d, techs in spec],
            "offer_id string, scrap_date date, technologies_required array<string>",
        ).select(*[F.lit(None).cast("string").alias(c) for c in [
            "job_title", "company_name", "salary_raw", "salary_unit_raw", "valid_until_raw", "location",
            "contract_type", "work_schedule", "position_level", "work_mode"]],
            *[F.lit(None).cast("array<string>").alias(c) for c in [
                "specialization", "responsibilities_list", "requirements_mandatory", "requirements_optional"]],
            "technologies_required", F.lit(None).cast("array<string>").alias("technologies_optional"),
            F.lit("u").alias("url"), F.lit(None).cast("string").alias("date_added_raw"), "offer_id", "scrap_date")

    waves = [
        [("1", 0, ["SQL", "SQL", ""]), ("2", 0, ["SQL", "Go"]), ("3", 1, ["Go"])],
        [("1", 0, ["SQL", "SQL", ""]), ("4", 3, ["SQL"]), ("5", 1, ["Go"])],
        [("6", 5, ["Rust"]), ("7", 4, None)],
    ]
    landing, sink, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "ckpt"))
    for spec in waves:
        rows(spec).write.mode("append").parquet(landing)
        start_technology_counts(spark, landing, sink, ckpt)
    got = sorted((r["scrap_date"], r["technology"], r["n_offers"]) for r in
                 open_day_counts(spark, landing, sink).collect())
    assert got == [(_day(0), "Go", 1), (_day(0), "SQL", 2), (_day(1), "Go", 2), (_day(3), "SQL", 1),
                   (_day(5), "Rust", 1)]
    batch = sorted((r["scrap_date"], r["technology"], r["n_offers"]) for r in
                   technology_day_counts(spark.read.parquet(landing)).collect())
    assert batch == got


def test_new_offer_rule_matches_sql_on_tables(spark):
    from jobtide.streaming.new_offers import NEW_OFFERS_SQL
    from tests.conftest import tables_dir
    from tests.duckdb_check import assert_same

    for scale in ("sf0.01", "odd"):
        tables = tables_dir(scale)
        raw = spark.read.parquet(os.path.join(tables, "raw_listings.parquet"))
        history = spark.read.parquet(os.path.join(tables, "offer_history.parquet"))
        assert_same(new_offers_batch(raw, history), tables, NEW_OFFERS_SQL)


def test_ingest_reads_only_the_files_of_touched_days(spark, scratch_dir):
    from jobtide.plans.curate import curate_offers
    from jobtide.sources.stages import read_table
    from jobtide.streaming.ingest import ingest_arrivals
    from tests.conftest import tables_dir

    rows = read_table(spark, tables_dir("sf0.01"), "enriched_offers")
    days = [r[0] for r in rows.select("scrap_date").distinct().orderBy("scrap_date").limit(3).collect()]
    landing, name = os.path.join(scratch_dir, "landing zone"), f"jobs_test.i_{os.path.basename(scratch_dir).replace('-', '_').lower()}"

    def land(part):
        part.coalesce(1).write.mode("append").parquet(landing)
        ingest_arrivals(spark, landing, name, os.path.join(scratch_dir, "ckpt"), history_location=os.path.join(scratch_dir, "history"))

    half = F.hash("offer_id") % 2 == 0
    land(rows.where(F.col("scrap_date") == days[0]))
    first = os.listdir(landing)
    land(rows.where((F.col("scrap_date") == days[1]) & half))
    for file in first:  # made unreadable: a day that isn't touched must not be read again
        if file.endswith(".parquet"):
            with open(os.path.join(landing, file), "wb") as broken:
                broken.write(b"damaged for this test")
    land(rows.where(((F.col("scrap_date") == days[1]) & ~half) | (F.col("scrap_date") == days[2])))
    expected = curate_offers(rows.where(F.col("scrap_date").isin(days)))
    assert sorted(map(repr, spark.table(name).select(expected.columns).collect())) == sorted(map(repr, expected.collect()))


def test_harvest_writes_days_once_per_run_and_takes_late_crawls(spark, scratch_dir, monkeypatch):
    writes = []

    def counted(rows, folder):
        writes.append(folder)
        write_stage(rows, folder)

    write_stage = listing_harvest.write_stage
    monkeypatch.setattr(listing_harvest, "write_stage", counted)
    folders = [os.path.join(scratch_dir, name) for name in ("landing", "raw", "work", "checkpoint")]

    def arrive(crawl, day, page_no, url):
        card = f'<div data-test="default-offer"><a data-test="link-offer" href="{url}">Welder</a></div>' if url else "<p>No offers</p>"
        row = (page_no, _day(day), crawl, page_no, dt.datetime(2025, 1, 1), card)
        spark.createDataFrame([row], LISTING_PAGES).coalesce(1).write.mode("append").parquet(folders[0])

    def harvested():
        listing_harvest.start_listing_harvest(spark, *folders, max_files_per_trigger=1)
        return sorted(r.url[-2:] for r in listing_harvest.read_harvest(spark, *folders[1:3]).collect())

    for page in [("a", 0, 2, None), ("a", 0, 1, "/o,1"), ("a", 1, 2, None), ("a", 1, 1, "/o,2")]:
        arrive(*page)
    assert harvested() == [",1", ",2"] and len(writes) == 1
    arrive("b", 1, 1, "/o,3")  # another crawl of a day that was complete, and not yet at its end
    assert harvested() == [",1", ",2", ",3"]
    assert harvested() == [",1", ",2", ",3"] and len(writes) == 1
