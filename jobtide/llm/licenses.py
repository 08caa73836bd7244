"""License notices in texts, found through a positional index of their rarest words.

A notice is a set of key phrases. Each phrase is indexed under its two words
that the fewest documents contain; where both stand at the right distance, the
whole phrase is compared. One pass counts the documents per word, a second
scans each text where it lies, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose every place is counted, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further labels, each with notices; a notice needs all of its phrases.
NOTICES = {
    "apache-2.0": [["apache license", "version 2 0"]],
    "mit": [["mit license"], ["permission is hereby granted free of charge", "the software is provided as is"]],
    "bsd": [["bsd license"], ["redistribution and use in source and binary forms", "provided by the copyright holders"]],
    "gpl-3": [["general public license", "version 3"]],
    "lgpl": [["lesser general public license"]],
    "mpl": [["mozilla public license"]],
    "isc": [["permission to use copy modify and or distribute this software"]],
    "cc-by-nc": [["cc by nc"], ["creative commons attribution noncommercial"]],
    "cc-by": [["creative commons attribution"]],
}

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _index(words: DataFrame, phrases: list[list[str]]) -> dict[str, list[tuple[int, int, int]]]:
    """Word to ``(phrase, offset, 0 or 1)``: every phrase under the two of its words in the fewest documents."""
    vocabulary = sorted({w for phrase in phrases for w in phrase})
    found = words.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word"))
    documents = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}  # a row per vocabulary word
    index: dict[str, list[tuple[int, int, int]]] = {}
    for i, phrase in enumerate(phrases):
        rarest = sorted(set(phrase), key=lambda w: (documents.get(w, 0), w))[:2]
        for which, word in enumerate(rarest):
            index.setdefault(word, []).append((i, phrase.index(word), which))
    return index


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every row of ``docs(doc_id, text)``; null texts count as empty.

    Words are runs of letters, digits and non-ASCII characters, compared with
    A-Z in lower case and numbered from 0. Returns ``doc_id, n_words``; the
    number of places of BASE phrases with the first and last (null without
    any); their labels, and those of NOTICES too, sorted and joined by commas
    (empty without any); and as ``score`` the largest share of a notice's
    phrases found.
    """
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), CAPITALS, SMALL)
    words = docs.select("doc_id", F.array_remove(F.split(text, BETWEEN_WORDS), "").alias("words"))
    notices = [(BASE[p], [p]) for p in BASE] + [(label, n) for label in NOTICES for n in NOTICES[label]]
    phrases = list(dict.fromkeys(p for _, notice in notices for p in notice))
    split = [p.split() for p in phrases]
    index = _index(words, split)
    postings = F.create_map(*[x for word, entries in index.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(o).alias("offset"), F.lit(w).alias("which"))
                               for p, o, w in entries]))])

    def starts(which: int) -> Column:
        return F.flatten(F.transform("hits", lambda hit: F.transform(
            F.filter(hit["entries"], lambda e: e["which"] == which),
            lambda e: F.struct(e["phrase"].alias("phrase"), (hit["at"] - e["offset"]).alias("start")))))

    def whole(place: Column) -> Column:
        phrase = F.element_at(F.array(*[_strings(p) for p in split]), place["phrase"] + 1)
        return (place["start"] >= 0) & (F.slice("words", place["start"] + 1, F.size(phrase)) == phrase)

    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), F.try_element_at(postings, w).alias("entries"))),
                    lambda hit: hit["entries"].isNotNull())
    no_hits = F.array().cast("array<struct<at:int,entries:array<struct<phrase:int,offset:int,which:int>>>>")
    rarest = [word for word, entries in index.items() if any(which == 0 for *_, which in entries)]
    found = words.withColumn("hits", F.when(F.arrays_overlap("words", _strings(rarest)), hits).otherwise(no_hits)) \
        .withColumn("places", F.filter(F.array_intersect(starts(0), starts(1)), whole)) \
        .withColumn("phrases", F.array_distinct(F.col("places.phrase"))) \
        .withColumn("base", F.transform(F.filter("places", lambda c: c["phrase"] < len(BASE)), lambda c: c["start"]))

    def share(notice: list[str]) -> Column:
        return F.size(F.array_intersect("phrases", F.array(*[F.lit(phrases.index(p)) for p in notice]))) / len(notice)

    def labels(chosen: list[tuple[str, list[str]]]) -> Column:
        named = F.array(*[F.when(share(notice) == 1, F.lit(label)) for label, notice in chosen])
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min("base").cast("long").alias("first_word"), F.array_max("base").cast("long").alias("last_word"),
        labels(notices[:len(BASE)]).alias("base_labels"), labels(notices).alias("labels"),
        F.greatest(*[share(notice) for _, notice in notices]).alias("score"))
