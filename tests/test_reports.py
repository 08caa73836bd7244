"""Each report equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from jobtide import jobs
from jobtide.plans import reports as rep
from tests.conftest import tables_dir
from tests.duckdb_check import assert_same

REPORTS = sorted(
    n[:-4].lower() for n in dir(rep)
    if n.endswith("_SQL") and n not in ("CURRENT_SQL", "LOADS_SQL")
)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_report_matches_sql(spark, name, scale):
    tables = tables_dir(scale)
    assert_same(getattr(jobs, name)(spark, tables), tables, getattr(rep, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["offers_by_city", "technology_cooccurrence", "salary_percentiles_by_city",
                                  "offers_per_company", "company_hiring_trend"])
def test_report_on_odd_rows(spark, name):
    """Nulls, repeated rows and repeated keys do not change the agreement."""
    tables = tables_dir("odd")
    assert_same(getattr(jobs, name)(spark, tables), tables, getattr(rep, name.upper() + "_SQL"))


def test_offers_per_company_top_k(spark):
    tables = tables_dir("sf0.01")
    full = {r["company_name"]: r["rank"] for r in jobs.offers_per_company(spark, tables).collect()}
    top = jobs.offers_per_company(spark, tables, k=5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert all(full[r["company_name"]] == r["rank"] for r in top)


def test_exact_quantiles_with_a_hot_group(spark):
    """A group holding most rows spans several range partitions and stays exact."""
    import random

    from jobtide.operators.ranking import exact_quantiles

    rnd = random.Random(5)
    rows = [("hot", float(rnd.randint(1, 5000))) for _ in range(6000)]
    rows += [(f"g{i % 37}", float(rnd.randint(1, 300))) for i in range(900)] + [("one", 7.0), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(16)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        result = exact_quantiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99})
        got = {r["g"]: r for r in result.collect()}
    finally:
        spark.conf.set(key, old)
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)):
            pos = (len(vals) - 1) * q
            lo, hi = int(pos // 1), int(-(-pos // 1))
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert abs(got[g][name] - want) < 1e-9, (g, name)
        assert got[g]["n"] == len(vals)


def test_reports_from_a_materialised_current_table(spark, scratch_dir):
    """Reports given the materialised current offers equal the reports computing them."""
    import inspect
    import os

    from jobtide.sources.stages import read_table

    history = read_table(spark, tables_dir("sf0.01"), "offer_history")
    path = os.path.join(scratch_dir, "current")
    rep.materialize_current_offers(history, path)
    current = spark.read.parquet(path)
    names = [n for n, f in inspect.getmembers(rep, inspect.isfunction)
             if not n.startswith("_") and "current" in inspect.signature(f).parameters]
    assert len(names) >= 25
    for n in names:
        fn = getattr(rep, n)
        a = sorted(map(repr, fn(history).collect()))
        b = sorted(map(repr, fn(history, current=current).collect()))
        assert a == b, n


def test_dashboard_refresh_writes_every_report(spark, scratch_dir):
    import os

    from jobtide.plans.dashboard import refresh_dashboard
    from jobtide.sources.stages import read_table

    history = read_table(spark, tables_dir("sf0.01"), "offer_history")
    names = refresh_dashboard(history, scratch_dir, ["offers_by_region", "salary_percentiles_by_city",
                                                     "technology_demand"])
    for name in names:
        written = sorted(map(repr, spark.read.parquet(os.path.join(scratch_dir, name)).collect()))
        direct = sorted(map(repr, getattr(rep, name)(history).collect()))
        assert written == direct, name
