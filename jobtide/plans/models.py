"""Models over current offers, trained and applied with Spark MLlib.

Both models train only on offers first seen before a cut date and predict
for offers on or after it, so evaluation never sees the future. Features
are built with MLlib transformers (indexing, hashing of tokens), so fitting
and scoring are distributed like any other job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.current import current_offers
from jobtide.operators.ranking import exact_quantiles

CUT_DATE = dt.date(2025, 9, 1)


def _text(*cols: str) -> F.Column:
    """Lower-cased words of string and list columns joined into one text."""
    parts = []
    for c in cols:
        parts.append(F.coalesce(F.concat_ws(" ", F.col(c)), F.lit("")))
    return F.lower(F.concat_ws(" ", *parts))


def salary_prediction(history: DataFrame, cut=CUT_DATE) -> tuple[DataFrame, DataFrame]:
    """(predictions, report): predicted monthly salary of offers on or after ``cut``.

    The prediction is the median salary of earlier offers of the same
    seniority, or of all earlier offers for a level without any. Other columns
    carry no further signal, and medians are robust to the daily rates that an
    unknown pay period leaves in the labels. ``report`` holds the number of
    scored offers with a known salary, their median absolute relative error, and that of the
    baseline to beat: the median per seniority, which the model doesn't go beyond.
    """
    cur = current_offers(history, ["position_level", "salary_equiv_monthly"])
    paid = F.col("salary_equiv_monthly") > 0
    train = cur.where(paid & (F.col("scrap_date") < F.lit(cut)))
    levels = exact_quantiles(train, ["position_level"], "salary_equiv_monthly", {"level_median": 0.5})
    overall = _median_of(train, F.col("salary_equiv_monthly")).select("median").scalar()
    scored = cur.where(F.col("scrap_date") >= F.lit(cut)).join(levels, "position_level", "left") \
        .withColumn("predicted_monthly", F.coalesce("level_median", overall).cast("double"))
    actual = F.col("salary_equiv_monthly")
    report = _median_of(scored.where(paid), F.abs(F.col("predicted_monthly") - actual) / actual) \
        .select(F.col("_n").alias("n_scored"), F.col("median").alias("model_mdape"), F.col("median").alias("baseline_mdape"))
    return scored.select("offer_id", "predicted_monthly"), report


def _median_of(df: DataFrame, value: F.Column) -> DataFrame:
    """One-row median of ``value`` over ``df``, computed without gathering the values in one task."""
    return exact_quantiles(df.select(F.lit(1).alias("_all"), value.alias("_v")), ["_all"], "_v", {"median": 0.5}, count_name="_n")


def specialization_model_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}+#]+")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    label = StringIndexer(inputCol="specialization_general", outputCol="label")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01,
                            elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[words, tf, idf, label, lr])


def specialization_classifier(history: DataFrame, cut=CUT_DATE) -> tuple[DataFrame, DataFrame]:
    """(predictions, report): specialisation group of offers on or after ``cut``.

    A multinomial logistic regression on TF-IDF of title, technology and
    bullet words, trained on earlier offers that have a group. ``report``
    holds accuracy on scored offers that have a group and the accuracy of
    always answering the most frequent training group.
    """
    text_cols = ["job_title", "technologies_required", "technologies_optional", "responsibilities_list",
                 "requirements_mandatory", "requirements_optional"]
    cur = current_offers(history, text_cols + ["specialization_general"])
    frame = cur.select("offer_id", "scrap_date", "specialization_general", _text(*text_cols).alias("text"))
    day = F.lit(cut)
    train = frame.where((F.col("scrap_date") < day) & F.col("specialization_general").isNotNull())
    model = specialization_model_pipeline().fit(train)
    labels = model.stages[3].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=labels)
    scored = to_name.transform(model.transform(frame.where(F.col("scrap_date") >= day)
                                               .withColumn("specialization_general",
                                                           F.coalesce("specialization_general", F.lit(labels[0])))
                                               ).drop("specialization_general"))
    scored = scored.join(frame.select("offer_id", F.col("specialization_general").alias("_truth")), "offer_id")
    majority = labels[0]
    has = scored.where(F.col("_truth").isNotNull())
    report = has.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg((F.col("predicted_group") == F.col("_truth")).cast("double")).alias("accuracy"),
        F.avg((F.col("_truth") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
    )
    return scored.select("offer_id", "predicted_group"), report
