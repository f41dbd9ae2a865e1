"""Text quality as a logistic regression over hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from reelpulse.llm.hashed_words import BASE, KIND, mix, prefix_sums, span_hashes, word_spans
from reelpulse.llm.labelled import labelled_sample
from reelpulse.llm.text_batches import flat_text, per_text, slices

BITS = 18
ORDERS = 2
REPEATED = np.uint64(0x52455045)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every word n-gram (n = 1, 2) of each text, and the text it is in.

    Runs of letters, of digits and of other marks are words. A word that
    equals the one before it counts as the word "repeated", so that loops look alike whatever they repeat.
    """
    starts, ends = word_spans(KIND[data], offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    words = span_hashes(prefix_sums(data), starts, ends)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (text[1:] == text[:-1])])[: len(words)]
    words = np.where(again, REPEATED, words)
    grams, texts = [words], [text]
    for n in range(1, ORDERS):
        inside = text[n:] == text[:-n]
        grams.append(mix(grams[-1][:-1] * np.uint64(BASE) + words[n:])[inside])
        texts.append(text[n:][inside])
    return (mix(np.concatenate(grams)) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(texts)


@dataclass
class Ftrl:
    """Follow the regularised leader, one coordinate and one document at a time."""

    rate: float = 2.0
    smooth: float = 1.0
    l1: float = 0.02
    l2: float = 0.02

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, float]], passes: int, size: int) -> np.ndarray:
        """Weights for (features, values, label) rows; the last weight is the bias."""
        z, n = np.zeros(size + 1), np.zeros(size + 1)
        for _ in range(passes):
            for features, values, label in rows:
                at, x = np.append(features, size), np.append(values, 1.0)
                w = self.weights(z[at], n[at])
                gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
                squares = n[at] + gradient**2
                z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / self.rate * w
                n[at] = squares
        return self.weights(z, n)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smooth + np.sqrt(n)) / self.rate + self.l2)


SCALE = 10.0  # n-gram frequencies are this many times their share of the text


def train_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = 8_000, passes: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> np.ndarray:
    """Weights of the hash buckets and the bias, learned from at most ``rows`` labelled documents (whole texts).

    Without any labelled text all weights are zero, which scores every text 0.5.
    """
    sample = labelled_sample(docs, labels, label_col, rows, id_col, text_col).select(F.xxhash64("id").alias("id"), "text", "label")

    def count(batches):
        for batch in batches:
            for part in slices(iter([batch])):
                data, offsets = flat_text(part.column(1))
                buckets, text = ngram_buckets(data, offsets)
                pairs, counts = np.unique(text << BITS | buckets, return_counts=True)
                ends = np.searchsorted(pairs, np.arange(1, part.num_rows + 1) << BITS).astype(np.int32)
                at = pa.array(np.concatenate([np.zeros(1, np.int32), ends]))
                columns = [pa.array((pairs & (1 << BITS) - 1).astype(np.int32)), pa.array(counts.astype(np.int32))]
                lists = [pa.ListArray.from_arrays(at, c) for c in columns]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists, part.column(2)], ["id", "buckets", "counts", "label"])

    def fit(batches):
        examples = [row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(4)), strict=True)]
        examples.sort(key=lambda row: (row[0], row[3], row[1]))
        vectors = [(np.array(b, np.int64), SCALE * np.array(c) / max(1, sum(c)), label) for _, b, c, label in examples]
        weights = Ftrl().fit(vectors, passes, 1 << BITS) if vectors else np.zeros((1 << BITS) + 1)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])

    counted = sample.mapInArrow(count, "id long, buckets array<int>, counts array<int>, label double")
    learned = counted.repartition(1).mapInArrow(fit, "bucket long, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[learned["bucket"].to_numpy(np.int64)] = learned["weight"].to_numpy()
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) of every whole text; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        buckets, text = ngram_buckets(data, offsets)
        w, n = shared.value, len(offsets) - 1
        sums = np.bincount(text, w[buckets], n)
        total = np.bincount(text, minlength=n)
        return [1 / (1 + np.exp(-np.clip(SCALE * sums / np.maximum(total, 1) + w[-1], -30, 30)))]

    return per_text(docs, id_col, text_col, [StructField("score", DoubleType())], lambda: compute)
