"""Deadline and posting-date parsers.

Both parsers assemble ``year-month-day`` from independently found parts,
skipping the parts that are missing, and read the result as a date. A lone year
therefore reads as 1 January and a year with a month as the 1st of that month;
impossible dates give NULL. ``try_cast`` keeps this NULL-on-error behaviour
identical with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.vocab import DATE_ADDED_LETTERS, DEADLINE_MONTHS, LETTERS, POSTING_MONTHS

DEADLINE_PATTERN = r"\(\s*(?:do|to)\s*(\d{1,2})\s*([" + LETTERS + r"]{3,})\s*\)"


def literal_map(mapping: dict) -> Column:
    """A constant MapType column built from a Python dict."""
    kv = []
    for k, v in mapping.items():
        kv += [F.lit(k), F.lit(v)]
    return F.create_map(*kv)


def _assemble_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws(
        "-",
        year.cast("string"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return text.try_cast("date")


def parse_valid_until(raw: Column, run_date: Column, strict: bool = False) -> Column:
    """Application deadline ('... (do 12 lis)') as a date relative to ``run_date``.

    The year is the run year, or the next one when the deadline month is before
    the run month. Without a match the result is 1 January of the run year,
    unless ``strict``, which returns NULL unless a known month was matched.
    """
    low = F.lower(raw)
    day = F.regexp_extract(low, DEADLINE_PATTERN, 1).try_cast("int")
    month = F.try_element_at(literal_map(DEADLINE_MONTHS), F.regexp_extract(low, DEADLINE_PATTERN, 2))
    year = F.when(month < F.month(run_date), F.year(run_date) + 1).otherwise(F.year(run_date))
    parsed = _assemble_date(year, month, day)
    if strict:
        return F.when(month.isNotNull(), parsed)
    return parsed


def parse_date_added(raw: Column, strict: bool = False) -> Column:
    """Polish long-form posting date ('21 października 2025') as a date.

    Day, month word and year are found independently; missing parts are
    skipped, so an English month gives the 1st of the month named by the day.
    ``strict`` returns NULL unless all three parts were found.
    """
    low = F.lower(raw)
    day = F.regexp_extract(low, r"(\d{1,2})", 1).try_cast("int")
    month = F.try_element_at(
        literal_map(POSTING_MONTHS),
        F.regexp_extract(low, r"\d{1,2}\s+([" + DATE_ADDED_LETTERS + r"]+)", 1),
    )
    year = F.regexp_extract(low, r"(\d{4})", 1).try_cast("int")
    parsed = _assemble_date(year, month, day)
    if strict:
        return F.when(day.isNotNull() & month.isNotNull() & year.isNotNull(), parsed)
    return parsed
