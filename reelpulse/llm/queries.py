"""Corpus jobs over a table root: each takes (spark, root) and reads ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import (
    byte_bpe, centroids, contamination, embeddings, language, licenses, passages, quality, simhash, token_counts, token_files,
    toxicity,
)
from reelpulse.llm.labelled import fold
from reelpulse.operators.common import with_scalars
from reelpulse.session import scratch_dir
from reelpulse.sources.tables import table_path

QUALITY_FOLDS, QUALITY_HELD, QUALITY_FROM = 5, 0, 0.3
TOXIC_FOLDS, TOXIC_HELD, TOXIC_FROM = 3, 1, 0.7
LANGUAGE_FOLDS, LANGUAGE_HELD = 4, 2
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(folds: int, held: int):
    return F.coalesce(fold("doc_id", folds) == held, F.lit(False)).alias("held_out")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document: word count, phrase places, labels and confidence."""
    return licenses.summarize_licenses(licenses.find_licenses(_table(spark, root, "documents")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, from a model that never saw the held-out fold's labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    weights = quality.train_quality(docs, labels.where(fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD))
    return quality.score_quality(docs, weights).select(
        "doc_id", _held_out(QUALITY_FOLDS, QUALITY_HELD), "score", (F.col("score") >= QUALITY_FROM).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, from a model that never saw the held-out fold's labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    machine = toxicity.train_toxicity(docs, labels.where(fold("doc_id", TOXIC_FOLDS) != TOXIC_HELD))
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", _held_out(TOXIC_FOLDS, TOXIC_HELD), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files under the scratch folder, and where each one lies in them."""
    folder = token_files.write_token_files(
        _table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), scratch_dir(spark, "tokens"), END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, folder)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's BPE ids and of the bytes that they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, root, "documents"), ranks).select(
        F.struct("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("sha")).alias("row"), "ids"
    )
    return byte_bpe.decode_ids(encoded, ranks, id_col="row").select(
        "row.doc_id", "row.n_tokens", F.col("row.sha").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    found = contamination.find_contained(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.withColumn("item_id", F.col("item_id").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned without the held-out fold."""
    docs = _table(spark, root, "documents")
    samples = language.learn_languages(docs.where(fold("doc_id", LANGUAGE_FOLDS) != LANGUAGE_HELD))
    return language.identify(docs, samples).select("doc_id", _held_out(LANGUAGE_FOLDS, LANGUAGE_HELD), "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors of each label: links, component and whether the vector is kept."""
    return embeddings.near_duplicate_vectors(_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once all passages of 100 bytes or more that stand earlier are gone."""
    left = passages.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the vectors: each vector's cluster and squared distance, and how tight the clusters are."""
    found, centres = centroids.cluster_vectors(_table(spark, root, "embeddings"))
    digests = spark.createDataFrame(
        [(i, centroids.centroid_digest(c)) for i, c in enumerate(centres)], "cluster int, centroid_sha256 string"
    )
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = with_scalars(digests.join(inertia, "cluster"), inertia.agg(F.sum("cluster_inertia").alias("inertia")))
    return found.join(F.broadcast(clusters), "cluster").select(  # one row for each of the eight clusters
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes and tokens every document has, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
