"""City and region from free-text locations such as 'Prosta 20, Wola, Warszawa (mazowieckie)'."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions import vocab
from jobtide.functions.dates import literal_map

L = vocab.LETTERS


def clean_location(location: Column) -> Column:
    """Lower-case; drop the 'company location' labels; '(' -> ','; drop ')'; collapse spaces."""
    s = F.lower(location)
    s = F.regexp_replace(s, "|".join(re.escape(p) for p in vocab.LOCATION_PREFIXES), "")
    s = F.regexp_replace(s, r"\(", ",")
    s = F.regexp_replace(s, r"\)", "")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def _alternation(words: list[str]) -> str:
    return "(" + "|".join(re.escape(w).replace(r"\ ", r"\s+") for w in words) + ")"


CITY_PATTERN = _alternation(vocab.CITIES)
REGION_WORD_PATTERN = _alternation(vocab.REGION_WORDS)
CAPITALISED_REGION_PATTERN = _alternation(vocab.CAPITALISED_REGION_NAMES)
WHOLE_CITY_PATTERN = f"(?<![{L}])" + CITY_PATTERN + f"(?![{L}])"


def extract_city(location: Column, strict: bool = False) -> Column:
    """City of a location.

    Default rule: the leftmost listed city anywhere in the text (even inside a
    street name), else the first run of letters of the last comma segment,
    rejected (NULL) when it looks like a region. ``strict`` matches listed
    cities as whole words and otherwise keeps the whole last segment that has a
    letter and is not a region name.
    """
    clean = clean_location(location)
    if strict:
        return _extract_city_strict(clean)
    listed = F.regexp_extract(clean, CITY_PATTERN, 1)
    last_segment = F.regexp_extract(clean, r"([^,]+)$", 1)
    fallback = F.initcap(F.regexp_extract(last_segment, f"([{L}]+)", 1))
    city = (
        F.when(listed != "", F.initcap(listed))
        .when(~fallback.rlike(REGION_WORD_PATTERN), fallback)
    )
    # One condition over ``city`` and ``city`` as the value: the shared subexpression is computed once.
    keep = ~city.rlike(CAPITALISED_REGION_PATTERN) & ~F.lower(city).rlike("(skie$|lia$)")
    return F.when(keep, city)


# The last comma segment (spaces around it ignored) that has a letter and is not a region name:
# the greedy prefix makes the engine take the rightmost segment that qualifies.
_REGION_NAMES = "|".join(
    re.escape(n) for n in sorted(vocab.POLISH_REGIONS + vocab.ENGLISH_REGION_NAMES, key=len, reverse=True)
)
LAST_PLACE_PATTERN = (
    r"^(?:.*,)?(?! *(?:" + _REGION_NAMES + r") *(?:,|$))([^,]*[" + L + r"][^,]*)(?:,[^,]*)*$"
)


def _extract_city_strict(clean: Column) -> Column:
    listed = F.regexp_extract(clean, WHOLE_CITY_PATTERN, 1)
    place = F.nullif(F.trim(F.regexp_extract(clean, LAST_PLACE_PATTERN, 1)), F.lit(""))
    return F.when(listed != "", F.initcap(F.regexp_replace(listed, r"\s+", " "))).otherwise(F.initcap(place))


def extract_region(location: Column, strict: bool = False) -> Column:
    """Region: the trimmed text after the last comma when it is only letters and spaces.

    English names are translated to Polish. Without a comma, or with digits,
    hyphens or dots in that text, the region is ''. ``strict`` takes the whole
    last segment and keeps it only if it is one of the sixteen Polish regions.
    """
    clean = clean_location(location)
    translations = literal_map(vocab.REGION_TRANSLATIONS)
    if strict:
        last = F.trim(F.get(F.reverse(F.split(clean, ",")), 0))
        translated = F.coalesce(F.try_element_at(translations, last), last)
        regions = F.array(*[F.lit(x) for x in vocab.POLISH_REGIONS])
        return F.when(F.array_contains(regions, translated), translated)
    raw = F.trim(F.regexp_extract(clean, rf",\s*([{L}\s]+)$", 1))
    return F.coalesce(F.try_element_at(translations, raw), raw)
