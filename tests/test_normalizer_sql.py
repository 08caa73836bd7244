"""Curation and each single-rule view equal an independent DuckDB statement of the rules."""

from __future__ import annotations

import pytest

from jobtide import jobs
from jobtide.plans import normalizers as norm
from tests.conftest import tables_dir
from tests.duckdb_check import assert_same

NAMES = ["parse_salaries", "parse_valid_until", "parse_date_added", "classify_work_terms",
         "classify_contract_type", "classify_position_level", "extract_city", "extract_region",
         "classify_specializations", "curate_offers", "curate_offers_strict"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_matches_sql(spark, name, scale):
    tables = tables_dir(scale)
    assert_same(getattr(jobs, name)(spark, tables), tables, getattr(norm, name.upper() + "_SQL"))
