"""Golden cases for every normaliser, run with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide.functions.dates import parse_date_added, parse_valid_until
from jobtide.functions.labels import (
    classify_contract_type,
    classify_position_level,
    classify_work_mode,
    classify_work_schedule,
    rank_position,
)
from jobtide.functions.location import extract_city, extract_region
from jobtide.functions.specialization import classify_specialization
from jobtide.functions.text import clean_company_name, offer_id, offer_id_or_empty

RUN = "2025-10-23"
D = dt.date.fromisoformat


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def sp(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_col(sp, values, expr_fn, dtype="string"):
    df = sp.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_offer_id_and_company(sp):
    urls = ["https://jobs.example.com/dev,oferta,1001?s=x", "https://jobs.example.com/about", None]
    assert one_col(sp, urls, offer_id) == ["1001", None, None]
    assert one_col(sp, urls, offer_id_or_empty) == ["1001", "", None]
    names = ["Acme S.A. O firmie", "Acme About the company", "Acme o firmie", None]
    assert one_col(sp, names, clean_company_name) == ["Acme S.A.", "Acme", "Acme o firmie", None]


DEADLINES = [
    ("ważna jeszcze 20 dni (do 12 lis)", D("2025-11-12"), D("2025-11-12")),
    ("valid for a month (to 21 Nov)", D("2025-11-21"), D("2025-11-21")),
    ("(do 5 sty)", D("2026-01-05"), D("2026-01-05")),
    ("(do 3 paź)", D("2025-10-03"), D("2025-10-03")),
    ("(do 31 lis)", None, None),
    ("(do 5 listopada)", D("2025-05-01"), None),
    ("(do 20 listopada)", None, None),
    ("do 12 lis", D("2025-01-01"), None),
    (None, D("2025-01-01"), None),
]


@pytest.mark.parametrize("strict", [False, True])
def test_valid_until(sp, strict):
    got = one_col(sp, [d[0] for d in DEADLINES],
                  lambda c: parse_valid_until(c, F.lit(RUN).cast("date"), strict))
    assert got == [d[2] if strict else d[1] for d in DEADLINES]


POSTED = [
    ("Opublikowana: 21 października 2025", D("2025-10-21"), D("2025-10-21")),
    ("1 pazdziernika 2025", D("2025-10-01"), D("2025-10-01")),
    ("Published: 5 October 2025", D("2025-05-01"), None),
    ("Published: 21 October 2025", None, None),
    ("21 października", None, None),
    ("30 lutego 2025", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("strict", [False, True])
def test_date_added(sp, strict):
    got = one_col(sp, [d[0] for d in POSTED], lambda c: parse_date_added(c, strict))
    assert got == [d[2] if strict else d[1] for d in POSTED]


SALARIES = [
    ("12 000–18 000 zł", "brutto / mies.", 12000, 18000, 15000, "range", "month", 15000),
    ("120,50–150,50 zł", "netto (+ VAT) / godz.", 120.5, 150.5, 135.5, "range", "hour", 21680),
    ("9 000 zł", "gross / mth.", 9000, 9000, 9000, "single", "month", 9000),
    ("120 000–180 000 zł", "brutto / rok", 120000, 180000, 150000, "range", "year", 12500),
    ("800–1 000 zł", "netto / dzień", 800, 1000, 900, "range", "unknown", 900),
    ("8 000– zł", "brutto / mies.", 8000, None, None, "range", "month", None),
    ("10,000 zł", "gross / month", 10, 10, 10, "single", "month", 10),
    ("8 000—12 000 zł", "brutto / mies.", 8000, 8000, 8000, "single", "month", 8000),
    ("do negocjacji", None, None, None, None, "none", "unknown", None),
    (None, None, None, None, None, "none", "unknown", None),
]


def test_categories(sp):
    assert one_col(sp, ["część etatu, pełny etat", "Part time", "dodatkowa / tymczasowa", None, "x"],
                   classify_work_schedule) == ["full_time", "part_time", "temporary", "unknown", "unknown"]
    assert one_col(sp, ["kontrakt B2B, umowa o pracę", "umowa zlecenie, kontrakt B2B", "umowa o staż / praktyki",
                        "umowa agencyjna", None], classify_contract_type) == [
        "employment", "b2b", "internship", "unknown", "unknown"]
    levels = ["starszy specjalista (Senior)", "młodszy specjalista (Junior)", "asystent", "Team Leader",
              "Tech Lead", "prezes", None]
    assert one_col(sp, levels, classify_position_level) == [
        "senior", "mid", "junior", "manager", "expert", "unknown", "unknown"]
    assert one_col(sp, levels, lambda c: rank_position(classify_position_level(c))) == [4, 3, 2, 6, 5, None, None]
    assert one_col(sp, levels, lambda c: classify_position_level(c, strict=True))[1] == "junior"
    assert one_col(sp, ["praca hybrydowa, praca zdalna", "praca stacjonarna, praca hybrydowa", "full office work",
                        None], classify_work_mode) == ["remote", "hybrid", "office", "unknown"]


@pytest.mark.parametrize("rules,fn", [
    ("work_schedule", classify_work_schedule),
    ("contract", classify_contract_type),
    ("level", classify_position_level),
    ("mode", classify_work_mode),
])
def test_every_pattern_alone(sp, rules, fn):
    from jobtide.functions import vocab

    table = {"work_schedule": vocab.WORK_SCHEDULE_RULES, "contract": vocab.CONTRACT_TYPE_RULES,
             "level": vocab.POSITION_LEVEL_RULES, "mode": vocab.WORK_MODE_RULES}[rules]
    cases = [(p.upper(), label) for label, phrases in table for p in phrases]
    got = one_col(sp, [c[0] for c in cases], fn)
    # A phrase can contain an earlier rule's phrase (e.g. 'team lead' holds 'lead'); the
    # earliest matching rule must win, which is the first rule whose phrase it contains.
    for (text, label), g in zip(cases, got):
        first = next(lbl for lbl, ps in table if any(p in text.lower() for p in ps))
        assert g == first, (text, g, label)


LOCATIONS = [
    ("Prosta 20, Wola, Warszawa (mazowieckie)", "Warszawa", "mazowieckie", "Warszawa", "mazowieckie"),
    ("Company location: Kraków (Lesser Poland)", "Kraków", "małopolskie", "Kraków", "małopolskie"),
    ("Siedziba firmy: Zielona Góra (lubuskie)", "Zielona Góra", "lubuskie", "Zielona Góra", "lubuskie"),
    ("Piotrkowska 1, Łódź", "Łódź", "łódzkie", "Łódź", "łódzkie"),
    ("Sopot (pomorskie)", None, "pomorskie", "Sopot", "pomorskie"),
    ("Gliwice (Silesian)", "Silesian", "śląskie", "Gliwice", "śląskie"),
    ("Poznańska 5, Sopot", "Poznań", "sopot", "Sopot", None),
    ("Nowy Sącz", "Nowy", "", "Nowy Sącz", None),
    ("Toruń (kujawsko-pomorskie)", "Toruń", "", "Toruń", "kujawsko-pomorskie"),
    ("12345", "", "", None, None),
    (None, None, None, None, None),
]


@pytest.mark.parametrize("strict", [False, True])
def test_location(sp, strict):
    vals = [x[0] for x in LOCATIONS]
    cities = one_col(sp, vals, lambda c: extract_city(c, strict))
    regions = one_col(sp, vals, lambda c: extract_region(c, strict))
    for case, c, r in zip(LOCATIONS, cities, regions):
        want = (case[3], case[4]) if strict else (case[1], case[2])
        assert (c, r) == want, case


def test_specialization(sp):
    cases = [
        (["AI/ML", "Backend"], "data"),
        (["Backend", "AI/ML"], "backend"),
        (["Data analytics & BI"], "data"),
        (["Game dev", "QA/Testing"], "qa"),
        (["Business analytics"], "business_analysis"),
        (["SAP&ERP"], "sap_erp"),
        (["Backend developer"], None),
        ([], None),
        (None, None),
    ]
    got = one_col(sp, [c[0] for c in cases], classify_specialization, "array<string>")
    assert got == [c[1] for c in cases]


def _brute_specialization(tags):
    import re as _re

    from jobtide.functions.vocab import SPECIALIZATION_GROUPS

    if tags is None:
        return None
    s = ", ".join(t for t in tags if t is not None).lower()
    s = _re.sub(r"[\[\]]", "", s).replace("&", ",").replace("/", ",")
    s = _re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ")
    for token in _re.split(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*", s):
        if token in SPECIALIZATION_GROUPS:
            return SPECIALIZATION_GROUPS[token]
    return None


def test_specialization_matches_token_rule_on_tables(spark):
    import os

    for scale in ("odd", "sf0.01"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "enriched_offers.parquet")
        df = spark.read.parquet(path).select("specialization")
        got = df.select("specialization", classify_specialization(F.col("specialization")).alias("g")).collect()
        for row in got:
            assert row["g"] == _brute_specialization(row["specialization"]), row


@pytest.mark.parametrize("strict", [False, True])
def test_curation_same_with_ansi_on_and_off_over_tables(spark, strict):
    import os

    from jobtide.plans.curate import curate_offers

    old = spark.conf.get("spark.sql.ansi.enabled")
    for scale in ("sf0.01", "odd"):
        enriched = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "enriched_offers.parquet"))
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            try:
                results.append(sorted(map(repr, curate_offers(enriched, strict=strict).collect())))
            finally:
                spark.conf.set("spark.sql.ansi.enabled", old)
        assert results[0] == results[1]
        assert len(results[0]) == enriched.count()
