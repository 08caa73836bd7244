"""Views of the history table: loads, current offers and offers open on a day.

History is unique on ``(offer_id, scrap_date)`` up to exact copies; an offer
still listed after the lookback is loaded again on a later day. Reports count
each offer once by reading its latest row, the *current offer*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.dedupe import last_per_key
from jobtide.schemas import CURATED_COLUMNS


def loads(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``(offer_id, scrap_date)``: exact copies count once.

    ``columns`` limits the payload so that the scan reads only what a report needs.
    """
    cols = columns or [c for c in CURATED_COLUMNS if c not in ("offer_id", "scrap_date")]
    cols = [c for c in cols if c not in ("offer_id", "scrap_date")]
    base = history.where(F.col("offer_id").isNotNull())
    if not cols:
        return base.select("offer_id", "scrap_date").distinct()
    return base.select("offer_id", "scrap_date", *cols).dropDuplicates(["offer_id", "scrap_date"])


def current_offers(history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest history row of every non-NULL offer id.

    One aggregation keyed by ``offer_id`` (``max_by`` on ``scrap_date``), so
    the work is one shuffle of the selected columns, pre-combined map-side.
    Pass ``columns`` to carry only the columns a report reads; ``scrap_date``
    is always kept.
    """
    wanted = columns or CURATED_COLUMNS
    payload = [c for c in CURATED_COLUMNS if c in wanted and c not in ("offer_id", "scrap_date")]
    payload = payload + [c for c in wanted if c not in CURATED_COLUMNS and c not in payload]
    base = history.where(F.col("offer_id").isNotNull()).select("offer_id", "scrap_date", *payload)
    latest = last_per_key(base, ["offer_id"], ["scrap_date"], payload + ["scrap_date"])
    ordered = [c for c in CURATED_COLUMNS if c in latest.columns]
    return latest.select(*ordered, *[c for c in latest.columns if c not in ordered])


def open_offers_as_of(history: DataFrame, as_of) -> DataFrame:
    """Offers whose latest row on or before ``as_of`` has a deadline not yet passed.

    ``days_left`` is the number of days from ``as_of`` to the deadline. The
    day filter is on the partition column, so only partitions up to ``as_of``
    are read.
    """
    day = F.lit(str(as_of)).cast("date")
    known = history.where(F.col("scrap_date") <= day)
    latest = current_offers(known)
    return (
        latest.where(F.col("valid_until") >= day)
        .withColumn("days_left", F.datediff(F.col("valid_until"), day).cast("int"))
    )
