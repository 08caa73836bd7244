"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from jobtide import jobs
from jobtide.operators.selection import recent_offer_ids
from jobtide.sources.stages import read_table
from tests.conftest import tables_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_curation_is_one_projection_without_python(spark):
    for fn in (jobs.curate_offers, jobs.curate_offers_strict):
        text = plan(fn(spark, tables_dir("sf0.01")))
        assert "Exchange" not in text
        assert "Python" not in text and "MapInArrow" not in text and "ArrowEval" not in text
        steps = [line for line in text.splitlines() if line.startswith("(") and ")" in line]
        assert all("codegen id" in line for line in steps if "Project" in line), steps


def test_lookback_prunes_history_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    read_table(spark, tables_dir("sf0.01"), "offer_history").write.partitionBy("scrap_date").parquet(path)
    history = spark.read.parquet(path)
    text = plan(recent_offer_ids(history, dt.date(2025, 10, 23)))
    assert "PartitionFilters: [isnotnull(scrap_date" in text
    assert "scrap_date#" in text and ">= 2025-09-08" in text


def test_extraction_parses_each_page_once(spark):
    text = plan(jobs.extract_offer_details(spark, tables_dir("sf0.01")))
    assert text.count("MapInArrow") == 2  # the operator line and its details section
    assert "PushedFilters: [IsNotNull(html)]" in text


def test_reports_read_only_needed_columns(spark):
    text = plan(jobs.offers_by_region(spark, tables_dir("sf0.01")))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("job_title" not in line and "technologies" not in line for line in read)


def test_enrichment_cuts_pages_before_parsing(spark):
    text = plan(jobs.enrich_offers(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
