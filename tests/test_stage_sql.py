"""Selection and stage-quality queries equal their DuckDB statements."""

from __future__ import annotations

import pytest

from jobtide import jobs
from jobtide.operators import selection
from jobtide.plans import curate, quality
from tests.conftest import tables_dir
from tests.duckdb_check import assert_same

CASES = {
    "select_new_offers": selection.select_new_offers_sql(),
    "recent_offer_ids": selection.recent_offer_ids_sql(),
    "detail_fetch_failures": selection.DETAIL_FETCH_FAILURES_SQL,
    "duplicate_urls_per_offer": quality.DUPLICATE_URLS_PER_OFFER_SQL,
    "listing_lifetimes": quality.LISTING_LIFETIMES_SQL,
    "column_null_rates": quality.COLUMN_NULL_RATES_SQL,
    "quarantine_bad_offers": curate.QUARANTINE_BAD_OFFERS_SQL,
    "offer_stage_funnel": quality.OFFER_STAGE_FUNNEL_SQL,
    "listing_position_drift": quality.LISTING_POSITION_DRIFT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    tables = tables_dir(scale)
    assert_same(getattr(jobs, name)(spark, tables), tables, CASES[name])
