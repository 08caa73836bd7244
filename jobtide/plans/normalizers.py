"""Single-normaliser views of the enriched stage, one row per offer and day.

Each view applies one family of curation rules to the distinct
``(offer_id, scrap_date)`` rows of the enriched stage; rows sharing that key
are copies, so keeping one is exact. They exist to inspect and audit one rule
family at a time against the raw text it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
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
from jobtide.functions.salary import salary_columns
from jobtide.functions.specialization import classify_specialization


def _distinct(enriched: DataFrame, cols: list[str]) -> DataFrame:
    return enriched.select("offer_id", "scrap_date", *cols).dropDuplicates(["offer_id", "scrap_date"])


def parse_salaries(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["salary_raw", "salary_unit_raw"])
    sal = salary_columns(F.col("salary_raw"), F.col("salary_unit_raw"))
    return base.select("offer_id", "scrap_date", *[c.alias(n) for n, c in sal.items()])


def parse_valid_until_view(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["valid_until_raw"])
    return base.select("offer_id", "scrap_date", "valid_until_raw",
                       parse_valid_until(F.col("valid_until_raw"), F.col("scrap_date")).alias("valid_until"))


def parse_date_added_view(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["date_added_raw"])
    return base.select("offer_id", "scrap_date", "date_added_raw",
                       parse_date_added(F.col("date_added_raw")).alias("date_added"))


def classify_work_terms(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["work_schedule", "work_mode"])
    return base.select("offer_id", "scrap_date",
                       classify_work_schedule(F.col("work_schedule")).alias("work_schedule"),
                       classify_work_mode(F.col("work_mode")).alias("work_mode"))


def classify_contract_type_view(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["contract_type"])
    return base.select("offer_id", "scrap_date",
                       classify_contract_type(F.col("contract_type")).alias("contract_type"))


def classify_position_level_view(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["position_level"])
    level = base.select("offer_id", "scrap_date",
                        classify_position_level(F.col("position_level")).alias("position_level"))
    return level.withColumn("position_rank", rank_position(F.col("position_level")))


def extract_city_view(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["location"])
    return base.select("offer_id", "scrap_date", "location",
                       extract_city(F.col("location")).alias("location_city"))


def extract_region_view(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["location"])
    return base.select("offer_id", "scrap_date", "location",
                       extract_region(F.col("location")).alias("location_region"))


def classify_specializations(enriched: DataFrame) -> DataFrame:
    base = _distinct(enriched, ["specialization"])
    return base.select("offer_id", "scrap_date",
                       classify_specialization(F.col("specialization")).alias("specialization_general"))


# ---------------------------------------------------------------- DuckDB statements of the same rules
#
# The snippets below restate each rule in DuckDB SQL over the ``enriched_offers``
# view, independently of the Spark expressions above; the tests compare both.

def _in_sql(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def _contains_any(col: str, words) -> str:
    return " OR ".join(f"contains({col}, '{w}')" for w in words)


def _rules_sql(col: str, rules) -> str:
    low = f"lower({col})"
    whens = " ".join(f"WHEN {_contains_any(low, phrases)} THEN '{label}'" for label, phrases in rules)
    return f"(CASE {whens} ELSE 'unknown' END)"


def _map_sql(expr: str, mapping: dict, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN {_in_sql([k])} THEN {v if isinstance(v, int) else _in_sql([v])}"
                     for k, v in mapping.items())
    return f"(CASE {expr} {whens} ELSE {default} END)"


def _spark_date_sql(year: str, month: str, day: str) -> str:
    """The date Spark reads from year-month-day joined with NULL parts skipped."""
    return (
        f"(CASE WHEN {year} IS NULL OR {year} < 1000 THEN NULL "
        f"WHEN {month} IS NOT NULL AND {day} IS NOT NULL "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE) "
        f"WHEN {month} IS NOT NULL THEN make_date({year}, {month}, 1) "
        f"WHEN {day} IS NOT NULL THEN (CASE WHEN {day} BETWEEN 1 AND 12 THEN make_date({year}, {day}, 1) END) "
        f"ELSE make_date({year}, 1, 1) END)"
    )


def _sql_snippets():
    from jobtide.functions import vocab

    L = vocab.LETTERS
    deadline = r"\(\s*(?:do|to)\s*(\d{1,2})\s*([" + L + r"]{3,})\s*\)"
    vu_low = "lower(valid_until_raw)"
    vu_day = f"TRY_CAST(nullif(regexp_extract({vu_low}, '{deadline}', 1), '') AS INTEGER)"
    vu_mon = _map_sql(f"regexp_extract({vu_low}, '{deadline}', 2)", vocab.DEADLINE_MONTHS)
    vu_year = f"(CASE WHEN {vu_mon} < month(scrap_date) THEN year(scrap_date) + 1 ELSE year(scrap_date) END)"
    valid_until = _spark_date_sql(vu_year, vu_mon, vu_day)

    da_low = "lower(date_added_raw)"
    da_day = f"TRY_CAST(nullif(regexp_extract({da_low}, '(\\d{{1,2}})', 1), '') AS INTEGER)"
    da_mon = _map_sql(f"regexp_extract({da_low}, '\\d{{1,2}}\\s+([{vocab.DATE_ADDED_LETTERS}]+)', 1)",
                      vocab.POSTING_MONTHS)
    da_year = f"TRY_CAST(nullif(regexp_extract({da_low}, '(\\d{{4}})', 1), '') AS INTEGER)"
    date_added = f"(CASE WHEN date_added_raw IS NULL THEN NULL ELSE {_spark_date_sql(da_year, da_mon, da_day)} END)"

    parts = ("string_split(regexp_replace(replace(replace(replace(lower(salary_raw), '–', '-'), ',', '.'), "
             "'zł', ''), '[\\x{00A0}\\x{202F}\\s]+', '', 'g'), '-')")
    number = "'(\\d+(?:\\.\\d+)?)'"
    lo = f"TRY_CAST(nullif(regexp_extract(({parts})[1], {number}, 1), '') AS DOUBLE)"
    hi = (f"(CASE WHEN len({parts}) >= 2 THEN TRY_CAST(nullif(regexp_extract(({parts})[2], {number}, 1), '') "
          f"AS DOUBLE) ELSE {lo} END)")
    period_rules = []
    for k, v in vocab.SALARY_PERIOD_KEYWORDS:
        if period_rules and period_rules[-1][0] == v:
            period_rules[-1][1].append(k)
        else:
            period_rules.append((v, [k]))
    period = _rules_sql("salary_unit_raw", period_rules)

    clean = ("trim(regexp_replace(replace(replace(regexp_replace(lower(location), "
             "'siedziba firmy:|company location:', '', 'g'), '(', ','), ')', ''), '\\s+', ' ', 'g'), ' ')")
    cities = "(" + "|".join(c.replace(" ", "\\s+") for c in vocab.CITIES) + ")"
    listed = f"regexp_extract({clean}, '{cities}', 1)"
    listed_cap = (f"array_to_string(list_transform(string_split({listed}, ' '), "
                  f"lambda w: upper(w[1]) || w[2:]), ' ')")
    fb_word = f"regexp_extract(regexp_extract({clean}, '([^,]+)$', 1), '([{L}]+)', 1)"
    fallback = f"(upper({fb_word}[1]) || {fb_word}[2:])"
    region_words = "(" + "|".join(vocab.REGION_WORDS) + ")"
    cap_regions = "(" + "|".join(vocab.CAPITALISED_REGION_NAMES) + ")"
    city1 = (f"(CASE WHEN {listed} <> '' THEN {listed_cap} "
             f"WHEN NOT regexp_matches({fallback}, '{region_words}') THEN {fallback} END)")
    city2 = f"(CASE WHEN regexp_matches({city1}, '{cap_regions}') THEN NULL ELSE {city1} END)"
    city = f"(CASE WHEN regexp_matches(lower({city2}), '(skie$|lia$)') THEN NULL ELSE {city2} END)"
    region_raw = f"trim(regexp_extract({clean}, ',\\s*([{L}\\s]+)$', 1), ' ')"
    region = f"(CASE WHEN location IS NULL THEN NULL ELSE coalesce({_map_sql(region_raw, vocab.REGION_TRANSLATIONS)}, {region_raw}) END)"

    spec_text = ("trim(regexp_replace(replace(replace(regexp_replace(lower(array_to_string(specialization, ', ')), "
                 "'[\\[\\]]', '', 'g'), '&', ','), '/', ','), '\\s+', ' ', 'g'), ' ')")
    keys = _in_sql(vocab.SPECIALIZATION_GROUPS)
    first_key = f"list_filter(string_split_regex({spec_text}, '\\s*,\\s*'), lambda t: t IN ({keys}))[1]"
    spec = f"(CASE WHEN specialization IS NULL THEN NULL ELSE {_map_sql(first_key, vocab.SPECIALIZATION_GROUPS)} END)"

    level = _rules_sql("position_level", vocab.POSITION_LEVEL_RULES)
    return {
        "valid_until": valid_until, "date_added": date_added, "lo": lo, "hi": hi, "period": period,
        "city": city, "region": region, "spec": spec, "level": level,
        "rank": _map_sql(level, vocab.POSITION_RANKS),
        "schedule": _rules_sql("work_schedule", vocab.WORK_SCHEDULE_RULES),
        "mode": _rules_sql("work_mode", vocab.WORK_MODE_RULES),
        "contract": _rules_sql("contract_type", vocab.CONTRACT_TYPE_RULES),
    }


_S = _sql_snippets()
_ONE_PER_KEY = ("WITH d AS (SELECT * FROM enriched_offers "
                "QUALIFY row_number() OVER (PARTITION BY offer_id, scrap_date) = 1)\n")
_SALARY_SELECT = f"""
  {_S['lo']} AS salary_min, {_S['hi']} AS salary_max, ({_S['lo']} + {_S['hi']}) / 2 AS salary_avg,
  CASE WHEN {_S['lo']} IS NULL THEN 'none' WHEN {_S['lo']} = {_S['hi']} THEN 'single' ELSE 'range' END AS salary_type,
  {_S['period']} AS salary_period,
  CASE {_S['period']} WHEN 'hour' THEN ({_S['lo']} + {_S['hi']}) / 2 * 160
       WHEN 'year' THEN ({_S['lo']} + {_S['hi']}) / 2 / 12 ELSE ({_S['lo']} + {_S['hi']}) / 2 END
    AS salary_equiv_monthly"""

PARSE_SALARIES_SQL = _ONE_PER_KEY + f"SELECT offer_id, scrap_date, {_SALARY_SELECT} FROM d"
PARSE_VALID_UNTIL_SQL = _ONE_PER_KEY + f"SELECT offer_id, scrap_date, valid_until_raw, {_S['valid_until']} AS valid_until FROM d"
PARSE_DATE_ADDED_SQL = _ONE_PER_KEY + f"SELECT offer_id, scrap_date, date_added_raw, {_S['date_added']} AS date_added FROM d"
CLASSIFY_WORK_TERMS_SQL = _ONE_PER_KEY + f"SELECT offer_id, scrap_date, {_S['schedule']} AS work_schedule, {_S['mode']} AS work_mode FROM d"
CLASSIFY_CONTRACT_TYPE_SQL = _ONE_PER_KEY + f"SELECT offer_id, scrap_date, {_S['contract']} AS contract_type FROM d"
CLASSIFY_POSITION_LEVEL_SQL = _ONE_PER_KEY + (
    f"SELECT offer_id, scrap_date, {_S['level']} AS position_level, {_S['rank']}::INTEGER AS position_rank FROM d")
EXTRACT_CITY_SQL = _ONE_PER_KEY + f"SELECT offer_id, scrap_date, location, {_S['city']} AS location_city FROM d"
EXTRACT_REGION_SQL = _ONE_PER_KEY + f"SELECT offer_id, scrap_date, location, {_S['region']} AS location_region FROM d"
CLASSIFY_SPECIALIZATIONS_SQL = _ONE_PER_KEY + f"SELECT offer_id, scrap_date, {_S['spec']} AS specialization_general FROM d"

CURATE_OFFERS_SQL = f"""
SELECT regexp_extract(url, ',oferta,(\\d+)', 1) AS offer_id, job_title,
  trim(regexp_replace(company_name, ' O firmie| About the company', '', 'g'), ' ') AS company_name,
  {_S['contract']} AS contract_type, {_S['schedule']} AS work_schedule, {_S['level']} AS position_level,
  {_S['mode']} AS work_mode, responsibilities_list, requirements_mandatory, requirements_optional,
  technologies_required, technologies_optional, url, {_S['valid_until']} AS valid_until,
  {_S['date_added']} AS date_added, {_SALARY_SELECT},
  {_S['rank']}::INTEGER AS position_rank, {_S['city']} AS location_city, {_S['region']} AS location_region,
  {_S['spec']} AS specialization_general, scrap_date
FROM enriched_offers"""


def _strict_sql_snippets():
    from jobtide.functions import vocab

    L = vocab.LETTERS
    clean = ("trim(regexp_replace(replace(replace(regexp_replace(lower(location), "
             "'siedziba firmy:|company location:', '', 'g'), '(', ','), ')', ''), '\\s+', ' ', 'g'), ' ')")
    cities = "(" + "|".join(c.replace(" ", "\\s+") for c in vocab.CITIES) + ")"
    whole = f"(?:^|[^{L}]){cities}(?:[^{L}]|$)"
    listed = f"regexp_extract({clean}, '{whole}', 1)"

    def title(expr):
        return f"array_to_string(list_transform(string_split({expr}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"

    regions = _in_sql(vocab.POLISH_REGIONS + vocab.ENGLISH_REGION_NAMES)
    segments = f"list_transform(string_split({clean}, ','), lambda x: trim(x, ' '))"
    usable = f"list_filter({segments}, lambda x: regexp_matches(x, '[{L}]') AND x NOT IN ({regions}))"
    city = (f"(CASE WHEN location IS NULL THEN NULL WHEN {listed} <> '' THEN {title(listed)} "
            f"WHEN len({usable}) > 0 THEN {title(usable + '[-1]')} END)")
    last = f"trim(({segments})[-1], ' ')"
    translated = f"coalesce({_map_sql(last, vocab.REGION_TRANSLATIONS)}, {last})"
    region = (f"(CASE WHEN {translated} IN ({_in_sql(vocab.POLISH_REGIONS)}) THEN {translated} END)")
    return city, region


def _curate_strict_sql() -> str:
    from jobtide.functions import vocab

    city, region = _strict_sql_snippets()
    level = _rules_sql("position_level", vocab.POSITION_LEVEL_RULES_STRICT)
    vu_low = "lower(valid_until_raw)"
    deadline = r"\(\s*(?:do|to)\s*(\d{1,2})\s*([" + vocab.LETTERS + r"]{3,})\s*\)"
    vu_mon = _map_sql(f"regexp_extract({vu_low}, '{deadline}', 2)", vocab.DEADLINE_MONTHS)
    da_low = "lower(date_added_raw)"
    da_all = (f"regexp_matches({da_low}, '\\d{{1,2}}') AND regexp_matches({da_low}, '\\d{{4}}') AND "
              + _map_sql(f"regexp_extract({da_low}, '\\d{{1,2}}\\s+([{vocab.DATE_ADDED_LETTERS}]+)', 1)",
                         vocab.POSTING_MONTHS) + " IS NOT NULL")
    avg = f"({_S['lo']} + {_S['hi']}) / 2"
    return f"""
SELECT regexp_extract(url, ',oferta,(\\d+)', 1) AS offer_id, job_title,
  trim(regexp_replace(company_name, ' O firmie| About the company', '', 'g'), ' ') AS company_name,
  {_S['contract']} AS contract_type, {_S['schedule']} AS work_schedule, {level} AS position_level,
  {_S['mode']} AS work_mode, responsibilities_list, requirements_mandatory, requirements_optional,
  technologies_required, technologies_optional, url,
  CASE WHEN {vu_mon} IS NOT NULL THEN {_S['valid_until']} END AS valid_until,
  CASE WHEN {da_all} THEN {_S['date_added']} END AS date_added,
  {_S['lo']} AS salary_min, {_S['hi']} AS salary_max, {avg} AS salary_avg,
  CASE WHEN {_S['lo']} IS NULL THEN 'none' WHEN {_S['lo']} = {_S['hi']} THEN 'single' ELSE 'range' END AS salary_type,
  {_S['period']} AS salary_period,
  CASE {_S['period']} WHEN 'hour' THEN {avg} * 160 WHEN 'year' THEN {avg} / 12 WHEN 'month' THEN {avg} END
    AS salary_equiv_monthly,
  {_map_sql(level, vocab.POSITION_RANKS)}::INTEGER AS position_rank, {city} AS location_city,
  {region} AS location_region, {_S['spec']} AS specialization_general, scrap_date
FROM enriched_offers"""


CURATE_OFFERS_STRICT_SQL = _curate_strict_sql()
