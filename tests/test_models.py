"""Model queries meet their acceptance bars and never train on later offers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobtide.plans import models
from jobtide.sources.stages import read_table
from tests.conftest import tables_dir


def test_salary_prediction_error(spark):
    history = read_table(spark, tables_dir("sf0.01"), "offer_history")
    preds, report = models.salary_prediction(history)
    r = report.first()
    assert r["n_scored"] > 0 and r["model_mdape"] < 0.25
    # The median of earlier offers of the level, worked out with pandas.
    last = history.toPandas().sort_values("scrap_date").drop_duplicates("offer_id", keep="last")
    paid = last[(last.scrap_date < dt.date(2025, 9, 1)) & (last.salary_equiv_monthly > 0)]
    levels = last.set_index("offer_id").position_level.map(paid.groupby("position_level").salary_equiv_monthly.median())
    assert all(abs(levels[p["offer_id"]] - p["predicted_monthly"]) < 1e-6 for p in preds.collect())
    later = history.where(F.col("scrap_date") >= F.lit(dt.date(2025, 9, 1))).select("offer_id").distinct()
    assert preds.count() == preds.join(later, "offer_id", "left_semi").count()
    assert preds.where(F.col("predicted_monthly") <= 0).count() == 0


def test_training_ignores_offers_after_the_cut(spark):
    history = read_table(spark, tables_dir("sf0.01"), "offer_history")
    # Later offers' salaries are scrambled: the predictions must not change.
    scrambled = history.withColumn(
        "salary_equiv_monthly",
        F.when(F.col("scrap_date") >= F.lit(dt.date(2025, 9, 1)), F.lit(1.0)).otherwise(F.col("salary_equiv_monthly")))
    a = {r["offer_id"]: r["predicted_monthly"] for r in models.salary_prediction(history)[0].collect()}
    b = {r["offer_id"]: r["predicted_monthly"] for r in models.salary_prediction(scrambled)[0].collect()}
    assert a == b


def test_specialization_classifier_accuracy(spark):
    history = read_table(spark, tables_dir("sf0.01"), "offer_history")
    preds, report = models.specialization_classifier(history)
    r = report.first()
    assert r["accuracy"] >= 0.8 and r["accuracy"] >= r["majority_accuracy"] + 0.2
    groups = {r["predicted_group"] for r in preds.select("predicted_group").distinct().collect()}
    from jobtide.functions.vocab import SPECIALIZATION_GROUP_NAMES

    assert groups <= set(SPECIALIZATION_GROUP_NAMES)
