"""Specialisation tags -> one general group."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.dates import literal_map
from jobtide.functions.vocab import SPECIALIZATION_GROUPS


def specialization_text(tags: Column) -> Column:
    """Tags joined with ', ', lower-cased, brackets dropped, '&' and '/' as commas, spaces collapsed."""
    joined = F.when(tags.isNotNull(), F.concat_ws(", ", tags))
    s = F.lower(joined)
    s = F.regexp_replace(s, r"[\[\]]", "")
    s = F.regexp_replace(s, "[&/]", ",")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


# A comma-separated token that is exactly one of the keys; the leftmost match is the first such token.
KEY_TOKEN_PATTERN = (
    r"(?:^|,)\s*("
    + "|".join(re.escape(k) for k in sorted(SPECIALIZATION_GROUPS, key=len, reverse=True))
    + r")\s*(?=,|$)"
)


def classify_specialization(tags: Column) -> Column:
    """Group of the first token, in input order, that equals a known key; else NULL.

    Tokens are the comma-separated parts of the normalised tag text. One
    anchored regular expression finds the first token equal to a key, so the
    rule stays a plain (code-generated) expression rather than a per-element
    lambda.
    """
    key = F.regexp_extract(specialization_text(tags), KEY_TOKEN_PATTERN, 1)
    return F.try_element_at(literal_map(SPECIALIZATION_GROUPS), F.nullif(key, F.lit("")))
