"""Ordered-rule classifiers for schedule, contract, seniority and work mode."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions import vocab


#: Ordered rules of each labelled column: the first label with a phrase in the text wins.
LABEL_RULES = {
    "contract_type": vocab.CONTRACT_TYPE_RULES,
    "work_schedule": vocab.WORK_SCHEDULE_RULES,
    "position_level": vocab.POSITION_LEVEL_RULES,
    "work_mode": vocab.WORK_MODE_RULES,
}


def classify(text: Column, rules: list[tuple[str, list[str]]], default: str = "unknown") -> Column:
    """First label whose phrase occurs anywhere in the lower-cased text.

    Plain substring tests (no regex, no word boundaries) keep this in
    whole-stage codegen. NULL text or no hit gives ``default``.
    """
    low = F.lower(text)
    out = None
    for label, phrases in rules:
        hit = reduce(lambda a, b: a | b, [low.contains(p) for p in phrases])
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out.otherwise(F.lit(default))


def classify_work_schedule(text: Column) -> Column:
    return classify(text, vocab.WORK_SCHEDULE_RULES)


def classify_contract_type(text: Column) -> Column:
    return classify(text, vocab.CONTRACT_TYPE_RULES)


def classify_position_level(text: Column, strict: bool = False) -> Column:
    rules = vocab.POSITION_LEVEL_RULES_STRICT if strict else vocab.POSITION_LEVEL_RULES
    return classify(text, rules)


def rank_position(level: Column) -> Column:
    """Numeric seniority: intern 1 ... director 7; unknown gives NULL."""
    out = None
    for label, rank in vocab.POSITION_RANKS.items():
        cond = level == label
        out = F.when(cond, F.lit(rank)) if out is None else out.when(cond, F.lit(rank))
    return out.cast("int")


def classify_work_mode(text: Column) -> Column:
    return classify(text, vocab.WORK_MODE_RULES)
