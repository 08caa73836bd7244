"""Corpus operators on empty tables, repeated rows and columns named like their own."""

from __future__ import annotations

import pytest

from jobtide.llm.exact_dedup import exact_duplicates
from jobtide.llm.licenses import scan_licenses
from jobtide.llm.line_dedup import drop_repeated_lines
from jobtide.llm.ngram_join import near_duplicates

TEXT = " ".join(f"w{i}" for i in range(30))
COLUMNS = "doc_id long, text string, a string, first string, component_id string, keep_id string, words string, removed_lines string"


@pytest.mark.parametrize("operator", [exact_duplicates, scan_licenses, drop_repeated_lines, near_duplicates])
def test_one_row_comes_back_for_each(spark, operator):
    rows = [(7, TEXT), (7, TEXT), (3, TEXT + "\n" + TEXT), (None, TEXT), (4, None), (5, "")]
    docs = spark.createDataFrame([(*row, *["x"] * 6) for row in rows], COLUMNS)
    got = operator(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(row[0]) for row in rows)
    assert operator(docs.where("false")).count() == 0


def test_equal_rows_keep_the_same_lines(spark):
    docs = spark.createDataFrame([(7, TEXT, "x"), (7, TEXT, "x"), (8, TEXT + "\nown", "x"), (None, "other", "x")],
                                 "doc_id long, text string, removed_lines string")
    got = sorted((r.doc_id or 0, r.text, r.removed_lines) for r in drop_repeated_lines(docs).collect())
    assert got == [(0, "other", 0), (7, TEXT, 0), (7, TEXT, 0), (8, "own", 1)]
