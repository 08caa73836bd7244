"""Page extraction, harvest and new-offer selection on small pages the tests build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from jobtide.operators.selection import recent_offer_ids, select_new_offers
from jobtide.plans.daily import enrich_offers
from jobtide.plans.harvest import harvest_listings, listing_page_health
from jobtide.schemas import LISTING_PAGES
from tests.conftest import tables_dir

BASE = "https://jobs.example.com"
DAY = dt.date(2025, 10, 22)

LISTING = """<div data-test="default-offer">
  <a data-test="link-offer-title" href="/dev,oferta,1001?s=a"> Data Engineer </a>
  <h3 data-test="text-company-name">Acme</h3>
  <p data-test="text-added">21 października 2025</p>
</div>
<div data-test="recommended-offer">
  <a data-test="link-offer" title="Tester" href="https://other.example.com/qa,oferta,1002"></a>
</div>
<div data-test="default-offer"><a data-test="link-offer">No href</a></div>
<div data-test="default-offer"><span>No link</span></div>"""

DETAIL = """<h1 data-scroll-id="job-title"> </h1><h1 data-test="text-positionName">Data Engineer</h1>
<h2 data-test="text-employerName">Acme<a>O firmie</a></h2>
<div data-scroll-id="contract-types-salary">
  <div data-test="text-earningAmount">12&nbsp;000–18&nbsp;000 zł</div><span>brutto / mies.</span>
</div>
<div data-test="section-duration-info"><p>ważna 20 dni</p><p></p><p>do 12 lis</p></div>
<ul>
  <li data-test="sections-benefit-workplaces">Kraków<br>(małopolskie)</li>
  <li data-test="sections-benefit-contracts">kontrakt B2B</li>
  <li data-test="sections-benefit-work-schedule">pełny etat</li>
  <li data-test="sections-benefit-employment-type-name">ekspert</li>
  <li data-test="sections-benefit-work-modes-other">praca stacjonarna</li>
  <li data-test="it-specializations"><div>icon</div><div>Specjalizacje: Big Data, Backend</div></li>
</ul>
<span data-test="item-technologies-expected">Py<b>Spark</b></span>
<span data-test="item-technologies-expected">SQL</span>
<section data-test="section-responsibilities"><ul><li>Build jobs</li><li> </li></ul></section>
<section data-test="section-requirements">
  <ul data-test="aggregate-bullet-model"><li>Three years</li></ul>
  <div data-test="offer-sub-section" data-scroll-id="requirements-optional-1">
    <ul data-test="aggregate-bullet-model"><li>Scala</li></ul>
  </div>
</section>
<script>var s = '<h1 data-scroll-id="job-title">Not this</h1></p>';</script><!-- <li>comment</li> -->"""


def _card(i, title="Job", company="Firm"):
    return (f'<div data-test="default-offer"><a data-test="link-offer-title" href="/j,oferta,{i}">{title}</a>'
            f'<h3 data-test="text-company-name">{company}</h3></div>')


def _pages_df(spark, pages):
    rows = [(n, DAY, "https://jobs.example.com/praca/it", p, dt.datetime(2025, 10, 22, 8, 0, n), h)
            for n, (p, h) in enumerate(pages)]
    return spark.createDataFrame(rows, LISTING_PAGES)


def test_harvest_stops_at_first_empty_page_and_skips_failures(spark):
    pages = _pages_df(spark, [
        (1, _card(1) + _card(2)),
        (2, None),
        (3, _card(3) + _card(1)),
        (4, "<div>no cards</div>"),
        (5, _card(5)),
    ])
    raw = harvest_listings(pages).orderBy("url").collect()
    assert [r["url"].rsplit(",", 1)[1] for r in raw] == ["1", "2", "3"]
    first = [r for r in raw if r["url"].endswith(",1")][0]
    assert (first["page_no"], first["card_pos"]) == (1, 0)
    health = listing_page_health(pages).collect()[0]
    assert (health["n_pages"], health["n_failed"], health["n_cards"], health["end_page"],
            health["n_after_end"], health["n_kept_cards"]) == (5, 1, 5, 4, 1, 4)


def _raw_df(spark, rows):
    return spark.createDataFrame(
        [(f"t{i}", None, None, url, "L", page, pos, day) for i, (url, page, pos, day) in enumerate(rows)],
        "title_raw string, company_raw string, date_added_raw string, url string, listing_url string, "
        "page_no int, card_pos int, scrap_date date")


def _history_df(spark, rows):
    return spark.createDataFrame(rows, "offer_id string, scrap_date date")


def test_lookback_edge_and_same_day_rerun(spark):
    raw = _raw_df(spark, [
        (f"{BASE}/a,oferta,1", 1, 0, DAY),
        (f"{BASE}/b,oferta,2", 1, 1, DAY),
        (f"{BASE}/c,oferta,3?x=1", 1, 2, DAY),
        (f"{BASE}/c,oferta,3?x=2", 1, 3, DAY),
        (f"{BASE}/about", 1, 4, DAY),
        (f"{BASE}/d,oferta,4", 1, 5, DAY),
    ])
    hist = _history_df(spark, [
        ("1", DAY - dt.timedelta(days=45)),
        ("2", DAY - dt.timedelta(days=46)),
        ("4", DAY),
    ])
    got = select_new_offers(raw, hist, DAY).orderBy("card_pos").collect()
    assert [r["offer_id"] for r in got] == ["2", "3", "4"]
    assert got[1]["url"].endswith("?x=1")
    assert [r["offer_id"] for r in select_new_offers(raw, None, DAY).collect()] == ["1", "2", "3", "4"]
    ids = {r["offer_id"]: r["n_loads"] for r in recent_offer_ids(hist, DAY, 45).collect()}
    assert ids == {"1": 1}


def test_cap_and_missing_page(spark):
    raw = _raw_df(spark, [(f"{BASE}/a,oferta,{i}", 1, i, DAY) for i in (1, 2, 3)])
    selected = select_new_offers(raw, None, DAY, cap=2)
    details = spark.createDataFrame(
        [(10, f"{BASE}/a,oferta,2", DAY, dt.datetime(2025, 10, 22, 9), "<h1 data-scroll-id='job-title'>A</h1>"),
         (11, f"{BASE}/a,oferta,2", DAY, dt.datetime(2025, 10, 22, 10), "<h1 data-scroll-id='job-title'>B</h1>"),
         (12, f"{BASE}/a,oferta,1", DAY, dt.datetime(2025, 10, 22, 11), None),
         (13, f"{BASE}/a,oferta,3", DAY, dt.datetime(2025, 10, 22, 11), "<h1 data-scroll-id='job-title'>C</h1>")],
        "fetch_id long, url string, scrap_date date, fetched_at timestamp_ntz, html string")
    rows = enrich_offers(selected, details, DAY).collect()
    assert [(r["offer_id"], r["job_title"]) for r in rows] == [("2", "B")]
    assert rows[0]["scrap_date"] == DAY


def test_harvest_dedup_loss_counts(spark):
    from jobtide.plans.harvest import harvest_dedup_loss

    pages = _pages_df(spark, [
        (1, _card(1) + _card(2)),
        (2, _card(2) + '<div data-test="default-offer"><a data-test="link-offer-title" '
                       'href="/j,oferta,1?s=x">Job</a></div>'),
        (3, "<p>end</p>"),
    ])
    r = harvest_dedup_loss(pages).collect()[0]
    assert (r["n_cards"], r["n_urls"], r["n_offers"], r["dropped_same_url"], r["dropped_same_offer"]) == (4, 3, 2, 1, 1)


def test_selection_does_not_depend_on_partitioning(spark):
    import os

    from pyspark.sql import functions as F

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(os.path.join(tables, "raw_listings.parquet"))
    history = spark.read.parquet(os.path.join(tables, "offer_history.parquet"))
    day = raw.agg(F.max("scrap_date")).first()[0]
    base = sorted(tuple(r) for r in select_new_offers(raw, history, day, cap=5).collect())
    for n in (1, 3, 11):
        shuffled = raw.repartition(n, F.rand(seed=n))
        again = sorted(tuple(r) for r in select_new_offers(shuffled, history, day, cap=5).collect())
        assert again == base
    assert 0 < len(base) <= 5


def test_stored_stages_equal_the_unstored_ones(spark):
    from jobtide import jobs

    for scale in ("sf0.01", "odd"):
        for stored, plain in (("store_harvest", "harvest_listings"), ("store_enriched_offers", "enrich_offers"),
                              ("store_curated_offers", "curate_offers"), ("store_quarantine", "quarantine_bad_offers")):
            got, expected = (getattr(jobs, name)(spark, tables_dir(scale)) for name in (stored, plain))
            assert got.columns == expected.columns
            assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect())), stored
