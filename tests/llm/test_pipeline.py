"""Stages of the corpus pipeline on a few rows that are made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline

SHARED = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix strong potions in the old stone tower "


def _documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.selectExpr("doc_id", "text", "'en' AS lang", "cast(char_length(text) AS long) AS n_chars", "'x' AS row", "1 AS kept")


def test_only_documents_without_letters_go_whether_languages_are_labelled_or_not(spark):
    docs = _documents(spark, [(1, SHARED), (2, "12 + 3 !"), (3, None), (4, ""), (5, "日本語"), (6, "7 é"), (None, "No id")])
    for lang in ("CAST(NULL AS STRING)", "'en'"):
        rows = docs.withColumn("lang", F.expr(lang))
        left = corpus_pipeline.keep_known_languages(spark, rows, "")
        assert left.columns == docs.columns
        assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 5, 6]


def test_repeated_passages_are_cut_and_other_columns_stay(spark):
    rows = [(1, SHARED + "alpha"), (2, "Before it: " + SHARED), (3, None), (4, ""), (5, "short é"), (6, SHARED)]
    docs = _documents(spark, rows)
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    found = {r.doc_id: (r.text, r.n_chars, r.row, r.kept) for r in left.collect()}
    assert found == {
        1: (SHARED + "alpha", len(SHARED) + 5, "x", 1),
        2: ("Before it: ", 11, "x", 1),
        3: (None, None, "x", 1),
        4: ("", 0, "x", 1),
        5: ("short é", 7, "x", 1),
    }


def test_one_of_each_group_of_near_duplicates_stays(spark):
    docs = _documents(spark, [(3, SHARED), (2, SHARED), (7, "something else entirely is written here"), (None, SHARED)])
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 7]
