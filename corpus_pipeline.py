"""From raw documents to token ids: language filter, de-duplication, decontamination, encoding.

Every stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes
each result as Parquet and hands it to the next stage, so a stage is computed
once and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import byte_bpe, contamination, language, passages, simhash
from reelpulse.llm.graph import written
from reelpulse.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told; those without any letter go, and only those if no language is labelled."""
    samples = language.learn_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return language.identify(whole, samples, id_col="row").where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each SimHash group; documents without an id stay."""
    groups = simhash.near_duplicates(docs)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; one that has nothing else goes."""
    # The text travels once, beside the other columns; a null text comes back as null.
    others = F.struct(*(c for c in docs.columns if c != "text"), F.isnull("text").alias("_no_text"))
    rows = docs.select(others.alias("row"), "doc_id", "text")
    left = passages.remove_repeats(rows, carry_col="row", as_text=True).where("n_removed < n_bytes OR n_bytes = 0")
    new = {
        "text": F.when(~F.col("row._no_text"), F.col("kept")),
        "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept").cast("long")).otherwise(F.col("row.n_chars")),
    }
    return left.select([new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    whole = docs.select("doc_id", "text")
    leaked = contamination.find_contained(whole, items).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(docs, ranks)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
