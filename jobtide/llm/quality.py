"""Quality filter: perplexity under a word-pair model of trusted text.

Texts that the model finds far harder than trusted ones (markup remains,
symbols, shouting, words thrown together) and far easier ones are rejected,
and so are those that say the same over and over. What counts as far is a quantile of the trusted texts in the same language. A
fifth of them is not learned from and says how hard good but new text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.members import with_labels
from jobtide.llm.word_model import score_texts
from jobtide.operators.ranking import checkpoint_dir


def score_quality(docs: DataFrame, trusted: DataFrame, tail: float = 0.001, prior_words: int = 40) -> DataFrame:
    """``(doc_id, lang, perplexity, lowest, highest, repeated, kept)`` for every row of ``docs(doc_id, text, lang)``.

    ``trusted(doc_id)`` names the documents to learn from. A document is kept
    if its perplexity by word lies between the ``tail`` quantile of trusted documents in
    its language and the ``1 - tail`` quantile of those not learned from, or of all if that is higher; languages without any take those of
    all trusted documents. ``repeated`` is the share of words that follow the same word as earlier in the text; it
    may be as high as the ``1 - tail`` quantile of all trusted documents. Short texts say little, so each text's mean is
    taken as if ``prior_words`` words of its language's trusted mean
    stood beside it. Null texts count as empty and are kept, as is everything
    if no document is trusted. ``docs`` must have the same rows in the same order each time it is read.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    trusted = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("new", F.xxhash64("doc_id") % 5 == 0)
    learned = with_labels(docs, trusted.where("not new").select("doc_id", F.lit(0).alias("label")))
    scored = score_texts(docs, learned).checkpoint()
    known = scored.join(trusted, "doc_id")

    def mean() -> Column:
        new = F.sum(F.when(F.col("new"), F.col("total"))) / F.sum(F.when(F.col("new"), F.col("words")))
        return F.coalesce(new, F.sum("total") / F.sum("words"), F.lit(0.0))

    means = known.groupBy("lang").agg(mean().alias("mean"))
    overall = known.agg(mean().alias("overall"))

    def with_mean(rows: DataFrame) -> DataFrame:
        usual = F.coalesce("mean", "overall")
        return rows.join(means.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left").drop("l") \
            .crossJoin(F.broadcast(overall)) \
            .withColumn("loss", (F.col("total") + usual * prior_words) / (F.col("words") + prior_words)) \
            .withColumn("repeated", F.col("repeated") / (F.col("words") + prior_words))

    low = F.percentile_approx("loss", tail, 100_000)
    high = F.greatest(*[F.percentile_approx(loss, 1 - tail, 100_000) for loss in (F.when(F.col("new"), F.col("loss")), F.col("loss"))])
    rated = with_mean(known)
    by_lang = rated.groupBy("lang").agg(low.alias("low"), high.alias("high")).withColumnRenamed("lang", "l")
    of_all = rated.agg(low.alias("any_low"), high.alias("any_high"),
                       F.percentile_approx("repeated", 1 - tail, 100_000).alias("most_repeated"))
    lowest, highest = F.coalesce("low", "any_low"), F.coalesce("high", "any_high")
    inside = (F.col("loss") >= lowest) & (F.col("loss") <= highest) & (F.col("repeated") <= F.col("most_repeated"))
    return with_mean(scored).join(by_lang, F.col("lang").eqNullSafe(F.col("l")), "left").crossJoin(F.broadcast(of_all)) \
        .select("doc_id", "lang", F.exp("loss").alias("perplexity"), F.exp(lowest).alias("lowest"),
                F.exp(highest).alias("highest"), "repeated", (F.coalesce(inside, F.lit(True)) | (F.col("words") == 0)).alias("kept"))
