"""Employer clusters against a brute-force union-find; approximate metrics within their bounds."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from jobtide import jobs
from jobtide.operators.components import connected_components
from tests.conftest import tables_dir


def _key(name: str) -> str:
    s = name.replace(" O firmie", "").replace(" About the company", "").replace("\u00a0", " ")
    return re.sub(r"\s+", " ", s.lower()).strip()


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    names = {n for n, _ in rows if n is not None}
    for n in names:
        parent[n] = n
    by_offer, by_key = defaultdict(set), defaultdict(set)
    for n, o in rows:
        if n is None:
            continue
        if o is not None:
            by_offer[o].add(n)
        by_key[_key(n)].add(n)
    for group in list(by_offer.values()) + list(by_key.values()):
        group = sorted(group)
        for other in group[1:]:
            union(group[0], other)
    members = defaultdict(set)
    for n in names:
        members[find(n)].add(n)
    offers = defaultdict(set)
    for n, o in rows:
        if n is not None and o is not None:
            offers[find(n)].add(o)
    return {n: (min(members[find(n)]), len(members[find(n)]), len(offers[find(n)])) for n in names}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_company_alias_clusters_match_union_find(spark, scale):
    tables = tables_dir(scale)
    rows = pd.read_parquet(f"{tables}/enriched_offers.parquet", columns=["company_name", "offer_id"])
    want = _brute_clusters(list(rows.itertuples(index=False, name=None)))
    got = {r["company_name"]: (r["cluster_id"], r["cluster_size"], r["n_offers"])
           for r in jobs.company_alias_clusters(spark, tables).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # A path needs many label hops; pointer jumping must still settle exactly.
    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(120)], "src string, dst string")
    comps = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert len(comps) == 121 and set(comps.values()) == {"v000"}


def _exact_quantile(values, q):
    v = sorted(values)
    pos = (len(v) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def _current(tables):
    h = pd.read_parquet(f"{tables}/offer_history.parquet")
    h = h[h.offer_id.notna()].sort_values("scrap_date").groupby("offer_id").tail(1)
    return h


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_bounds(spark, scale):
    tables = tables_dir(scale)
    hist = pd.read_parquet(f"{tables}/offer_history.parquet", columns=["company_name", "offer_id"])
    exact = hist[hist.company_name.notna()].groupby("company_name").offer_id.nunique()
    for r in jobs.approx_distinct_offers_by_company(spark, tables).collect():
        assert abs(r["n_offers_approx"] - exact[r["company_name"]]) <= 0.05 * exact[r["company_name"]]
    assert len(exact) == jobs.approx_distinct_offers_by_company(spark, tables).count()

    cur = _current(tables)
    paid = cur[cur.salary_equiv_monthly.notna()]
    for r in jobs.approx_salary_quantiles(spark, tables).collect():
        vals = paid[paid.position_level == r["position_level"]].salary_equiv_monthly.tolist()
        assert r["n_offers"] == len(vals)
        for q, got in ((0.5, r["p50_approx"]), (0.9, r["p90_approx"])):
            lo = _exact_quantile(vals, max(q - 0.01, 0.0))
            hi = _exact_quantile(vals, min(q + 0.01, 1.0))
            assert lo - 1e-9 <= got <= hi + 1e-9

    n = len(cur)
    counts = defaultdict(int)
    for techs in cur.technologies_required:
        if techs is not None:
            for t in {t for t in techs if t}:
                counts[t] += 1
    got = {r["technology"]: r["n_offers_approx"] for r in jobs.approx_top_technologies(spark, tables).collect()}
    for t, c in counts.items():
        if c >= 0.02 * n:
            assert t in got
        if c < 0.01 * n:
            assert t not in got
    for t, v in got.items():
        assert abs(v - counts[t]) <= 0.005 * n


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_company_alias_clusters_match_sql(spark, scale):
    from jobtide.plans.companies import COMPANY_ALIAS_CLUSTERS_SQL
    from tests.duckdb_check import assert_same

    tables = tables_dir(scale)
    assert_same(jobs.company_alias_clusters(spark, tables), tables, COMPANY_ALIAS_CLUSTERS_SQL)
