"""Declared schemas of every stage of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
ARR = T.ArrayType(T.StringType(), containsNull=True)


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# Fetched search-listing pages: one row per fetch of one page of a search.
LISTING_PAGES = _struct([
    ("fetch_id", T.LongType()),
    ("scrap_date", T.DateType()),
    ("listing_url", S),
    ("page_no", T.IntegerType()),
    ("fetched_at", T.TimestampNTZType()),
    ("html", S),
])

# Fetched offer pages: one row per fetch attempt of one offer URL.
DETAIL_PAGES = _struct([
    ("fetch_id", T.LongType()),
    ("url", S),
    ("scrap_date", T.DateType()),
    ("fetched_at", T.TimestampNTZType()),
    ("html", S),
])

# Raw link stage: one row per offer URL per crawl day.
RAW = _struct([
    ("title_raw", S),
    ("company_raw", S),
    ("date_added_raw", S),
    ("url", S),
    ("listing_url", S),
    ("page_no", T.IntegerType()),
    ("card_pos", T.IntegerType()),
    ("scrap_date", T.DateType()),
])

# The sixteen fields read from an offer page, in page order.
PAGE_SCALAR_FIELDS = [
    "job_title", "company_name", "salary_raw", "salary_unit_raw", "valid_until_raw",
    "location", "contract_type", "work_schedule", "position_level", "work_mode",
]
PAGE_LIST_FIELDS = [
    "specialization", "responsibilities_list", "requirements_mandatory",
    "requirements_optional", "technologies_required", "technologies_optional",
]
PAGE_FIELDS = PAGE_SCALAR_FIELDS + PAGE_LIST_FIELDS

PAGE_FIELDS_SCHEMA = _struct([(c, S) for c in PAGE_SCALAR_FIELDS] + [(c, ARR) for c in PAGE_LIST_FIELDS])

# Enriched stage: the page fields plus the listing columns, one row per new offer per day.
ENRICHED = _struct(
    [(f.name, f.dataType) for f in PAGE_FIELDS_SCHEMA.fields]
    + [("url", S), ("date_added_raw", S), ("offer_id", S), ("scrap_date", T.DateType())]
)

# Curated stage and the history table: 26 typed columns in this order.
CURATED = _struct([
    ("offer_id", S),
    ("job_title", S),
    ("company_name", S),
    ("contract_type", S),
    ("work_schedule", S),
    ("position_level", S),
    ("work_mode", S),
    ("responsibilities_list", ARR),
    ("requirements_mandatory", ARR),
    ("requirements_optional", ARR),
    ("technologies_required", ARR),
    ("technologies_optional", ARR),
    ("url", S),
    ("valid_until", T.DateType()),
    ("date_added", T.DateType()),
    ("salary_min", T.DoubleType()),
    ("salary_max", T.DoubleType()),
    ("salary_avg", T.DoubleType()),
    ("salary_type", S),
    ("salary_period", S),
    ("salary_equiv_monthly", T.DoubleType()),
    ("position_rank", T.IntegerType()),
    ("location_city", S),
    ("location_region", S),
    ("specialization_general", S),
    ("scrap_date", T.DateType()),
])

CURATED_COLUMNS = [f.name for f in CURATED.fields]
ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]
