"""Identifier and company-name expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.vocab import COMPANY_SUFFIXES

OFFER_ID_PATTERN = r",oferta,(\d+)"


def offer_id_or_empty(url: Column) -> Column:
    """Digits after ',oferta,' in the URL; '' when absent, NULL for a NULL URL.

    This is the curated form of the offer id.
    """
    return F.regexp_extract(url, OFFER_ID_PATTERN, 1)


def offer_id(url: Column) -> Column:
    """Digits after ',oferta,' in the URL, NULL when the URL carries none.

    This is the form used when selecting offers: a URL without an id is dropped.
    """
    return F.nullif(offer_id_or_empty(url), F.lit(""))


def clean_company_name(name: Column) -> Column:
    """Remove the board's 'O firmie' / 'About the company' suffixes and trim spaces."""
    pattern = "|".join(re.escape(s) for s in COMPANY_SUFFIXES)
    return F.trim(F.regexp_replace(name, pattern, ""))


def normalise_phrase(text: Column) -> Column:
    """Lower-case, collapse any whitespace run (no-break spaces included), trim."""
    collapsed = F.regexp_replace(F.lower(text), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
