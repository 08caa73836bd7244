"""Vocabularies of the job board, kept as plain data.

These values decide the curated labels, so they must stay exactly as the
board's pages and the established history spell them.
"""

from __future__ import annotations

# Letters that may form a word in Polish and English text (lower case).
LETTERS = "a-ząćęłńóśźż"

# Posting-date letters, as the posting-date parser accepts them.
DATE_ADDED_LETTERS = "a-zęóąśłżźćń"

# Abbreviated month names accepted in application deadlines: Polish, then English.
DEADLINE_MONTHS = {
    "sty": 1, "lut": 2, "mar": 3, "kwi": 4, "maj": 5, "cze": 6,
    "lip": 7, "sie": 8, "wrz": 9, "paź": 10, "paz": 10, "lis": 11, "gru": 12,
    "jan": 1, "feb": 2, "apr": 4, "may": 5, "jun": 6, "jul": 7,
    "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Polish genitive month names used in posting dates ("21 października 2025").
POSTING_MONTHS = {
    "stycznia": 1, "lutego": 2, "marca": 3, "kwietnia": 4, "maja": 5, "czerwca": 6,
    "lipca": 7, "sierpnia": 8, "września": 9, "października": 10, "pazdziernika": 10,
    "listopada": 11, "grudnia": 12,
}

# Pay-period keywords, tested in this order as substrings of the lower-cased unit text.
SALARY_PERIOD_KEYWORDS = [
    ("godz", "hour"), ("hr", "hour"), ("hour", "hour"),
    ("mth", "month"), ("mies", "month"), ("month", "month"),
    ("year", "year"), ("rok", "year"),
]

# Ordered label rules: the first label with any phrase inside the lower-cased text wins.
WORK_SCHEDULE_RULES = [
    ("full_time", ["pełny etat", "full-time", "full time", "fulltime"]),
    ("part_time", ["część etatu", "part-time", "part time", "parttime"]),
    ("temporary", ["dodatkowa", "tymczasowa", "temporary", "additional"]),
]

CONTRACT_TYPE_RULES = [
    ("employment", ["umowa o pracę", "contract of employment"]),
    ("b2b", ["b2b"]),
    ("mandate", ["umowa zlecenie", "contract of mandate"]),
    ("contract_work", ["umowa o dzieło", "contract for specific work"]),
    ("internship", ["staż", "internship", "apprenticeship"]),
    ("replacement", ["zastępstwo", "replacement"]),
    ("temporary", ["temporary", "staffing", "leasing"]),
]

POSITION_LEVEL_RULES = [
    ("director", ["dyrektor", "director"]),
    ("manager", ["kierownik", "koordynator", "menedżer", "manager", "supervisor", "team lead", "head of"]),
    ("expert", ["ekspert", "expert", "principal", "lead"]),
    ("senior", ["starszy", "senior"]),
    ("mid", ["specjalista", "specialist", "mid", "regular"]),
    ("junior", ["młodszy", "junior", "asystent", "assistant"]),
    ("intern", ["praktykant", "stażysta", "trainee", "intern"]),
]

# Corrected order: junior titles are tested before the generic "specialist" words.
POSITION_LEVEL_RULES_STRICT = [
    ("director", ["dyrektor", "director"]),
    ("manager", ["kierownik", "koordynator", "menedżer", "manager", "supervisor", "team lead", "head of"]),
    ("expert", ["ekspert", "expert", "principal", "lead"]),
    ("senior", ["starszy", "senior"]),
    ("mid", ["mid", "regular"]),
    ("junior", ["młodszy", "junior", "asystent", "assistant"]),
    ("mid", ["specjalista", "specialist"]),
    ("intern", ["praktykant", "stażysta", "trainee", "intern"]),
]

POSITION_RANKS = {
    "intern": 1, "junior": 2, "mid": 3, "senior": 4, "expert": 5, "manager": 6, "director": 7,
}

WORK_MODE_RULES = [
    ("remote", ["zdaln", "home office", "remote"]),
    ("hybrid", ["hybryd", "hybrid"]),
    ("office", ["stacjonarn", "full office", "office work"]),
]

# Phrases removed from locations before parsing.
LOCATION_PREFIXES = ["siedziba firmy:", "company location:"]

# Cities recognised anywhere in a location, in match priority order.
CITIES = [
    "warszawa", "kraków", "wrocław", "gdańsk", "poznań", "łódź", "szczecin", "lublin",
    "katowice", "bydgoszcz", "gdynia", "rzeszów", "białystok", "toruń", "kielce", "olsztyn",
    "opole", "zielona góra", "gorzów wielkopolski", "frankfurt", "berlin", "vienna",
]

# Lower-case region words that disqualify a fallback city (Polish, then English fragments).
REGION_WORDS = [
    "mazowieckie", "małopolskie", "dolnośląskie", "śląskie", "pomorskie", "wielkopolskie",
    "łódzkie", "podkarpackie", "lubelskie", "kujawsko-pomorskie", "zachodniopomorskie",
    "świętokrzyskie", "warmińsko-mazurskie", "lubuskie", "opolskie", "podlaskie",
    "masovian", "lesser", "silesia", "pomeranian", "greater", "lodz", "subcarpathia",
    "subcarpathian", "lower", "opole", "lubusz", "podlachia", "warmian", "kujavian", "west", "holy",
]

# The sixteen Polish regions (voivodeships).
POLISH_REGIONS = [
    "mazowieckie", "małopolskie", "dolnośląskie", "śląskie", "pomorskie", "wielkopolskie",
    "łódzkie", "podkarpackie", "lubelskie", "kujawsko-pomorskie", "zachodniopomorskie",
    "świętokrzyskie", "warmińsko-mazurskie", "lubuskie", "opolskie", "podlaskie",
]

# Capitalised Polish region names that disqualify a city; hyphenated names cut at the hyphen.
CAPITALISED_REGION_NAMES = [
    "Mazowieckie", "Małopolskie", "Dolnośląskie", "Śląskie", "Pomorskie", "Wielkopolskie",
    "Łódzkie", "Podkarpackie", "Lubelskie", "Kujawsko", "Zachodniopomorskie",
    "Świętokrzyskie", "Warmińsko", "Lubuskie", "Opolskie", "Podlaskie",
]

# English region names translated to their Polish names.
REGION_TRANSLATIONS = {
    "masovian": "mazowieckie",
    "lesser poland": "małopolskie",
    "lower silesia": "dolnośląskie",
    "pomeranian": "pomorskie",
    "greater poland": "wielkopolskie",
    "silesian": "śląskie",
    "subcarpathian": "podkarpackie",
    "lodz": "łódzkie",
    "łódź": "łódzkie",
}

# Whole English region names that are never a city (used by the strict city rule).
ENGLISH_REGION_NAMES = [
    "masovian", "lesser poland", "lower silesia", "lower silesian", "pomeranian",
    "greater poland", "silesian", "silesia", "subcarpathian", "subcarpathia", "lodz", "lodz voivodeship",
    "lublin voivodeship", "kuyavian-pomeranian", "kujavian-pomeranian", "west pomeranian",
    "holy cross", "warmian-masurian", "lubusz", "opole voivodeship", "podlachia", "podlaskie",
]

# Specialisation tag tokens and the general group each one names.
SPECIALIZATION_GROUPS = {
    "backend": "backend",
    "frontend": "frontend",
    "full-stack": "fullstack",
    "fullstack": "fullstack",
    "mobile": "mobile",
    "qa": "qa",
    "testing": "qa",
    "test": "qa",
    "devops": "devops",
    "architecture": "architecture",
    "architect": "architecture",
    "security": "security",
    "ai": "data",
    "ml": "data",
    "big data": "data",
    "data science": "data",
    "data analytics": "data",
    "bi": "data",
    "analytics": "data",
    "system analytics": "business_analysis",
    "business analytics": "business_analysis",
    "project management": "project_management",
    "product management": "project_management",
    "agile": "project_management",
    "scrum": "project_management",
    "sap": "sap_erp",
    "erp": "sap_erp",
    "helpdesk": "helpdesk_admin",
    "it admin": "helpdesk_admin",
    "support": "helpdesk_admin",
    "embedded": "embedded",
    "ux": "ux_ui",
    "ui": "ux_ui",
    "design": "ux_ui",
}

SPECIALIZATION_GROUP_NAMES = sorted(set(SPECIALIZATION_GROUPS.values()))

# Company-name suffixes that the board appends from its "about the employer" link.
COMPANY_SUFFIXES = [" O firmie", " About the company"]
