"""Toxicity as a factorization machine over hashed terms.

Besides a weight, each term has a short vector; two terms that stand in the
same text add the product of their vectors. So the model can hold that an
insult with the mention of a group is worse than either alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from reelpulse.llm.hashed_words import KIND, LETTER, mix, prefix_sums, span_hashes, word_spans
from reelpulse.llm.labelled import labelled_sample
from reelpulse.llm.text_batches import LOWER, flat_text, per_text, slices

BITS = 20
STEM_BYTES = 5
FACTORS = 8


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every term of each text, and the text it is in.

    Terms are the words of letters, A-Z in lower case, and the first five
    bytes of longer words, so that inflected and compound forms share a term.
    """
    data = LOWER[data]
    starts, ends = word_spans(KIND[data], offsets)
    letters = KIND[data[starts]] == LETTER
    starts, ends = starts[letters], ends[letters]
    text = np.searchsorted(offsets, starts, "right") - 1
    sums = prefix_sums(data)
    long = ends - starts > STEM_BYTES
    stems = mix(span_hashes(sums, starts[long], starts[long] + STEM_BYTES) + np.uint64(1))
    terms = np.concatenate([span_hashes(sums, starts, ends), stems])
    return (terms >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([text, text[long]])


@dataclass
class Machine:
    """Bias, and the weight and vector of each known term; ``place`` maps a bucket to its row, -1 if unknown."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    place: np.ndarray

    def score(self, buckets: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """The toxicity of ``n`` texts; a term counts once for each text, however often it stands there."""
        row = self.place[buckets]
        pairs = np.unique(text[row >= 0] * len(self.weights) + row[row >= 0]) if len(self.weights) else np.empty(0, np.int64)
        text, row = pairs // max(1, len(self.weights)), pairs % max(1, len(self.weights))
        margin = self.bias + np.bincount(text, self.weights[row], n)
        for vector in self.vectors.T:
            v = vector[row]
            margin += (np.bincount(text, v, n) ** 2 - np.bincount(text, v * v, n)) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def telling_terms(texts: list[np.ndarray], labels: np.ndarray, least_gain: float, least_texts: int = 3) -> np.ndarray:
    """All buckets whose presence tells something about the label: a chi-square above ``least_gain``."""
    every = np.concatenate(texts) if texts else np.empty(0, np.int64)
    toxic = np.repeat(labels, [len(t) for t in texts]) if texts else np.empty(0)
    seen = np.bincount(every, minlength=1 << BITS).astype(float)
    hits = np.bincount(every, toxic, 1 << BITS)
    share = labels.mean() if len(labels) else 0.0
    n = max(1, len(labels))
    spread = seen * share * (1 - share) * (1 - seen / n)
    gain = np.where((seen >= least_texts) & (spread > 0), (hits - seen * share) ** 2 / np.where(spread > 0, spread, 1), 0)
    return np.flatnonzero(gain > least_gain)


def fit_machine(
    texts: list[np.ndarray], labels: np.ndarray, least_gain: float = 20, passes: int = 8, rate: float = 0.1, decay: float = 1e-4
) -> Machine:
    """Train on the distinct buckets of each text by adaptive gradient steps, one text at a time.

    Terms that don't tell the labels apart get no weight: the many pairs they
    form would drown the few that matter. A chi-square of 20 is very
    unlikely by chance, even among all buckets.
    """
    chosen = telling_terms(texts, labels, least_gain)
    place = np.full(1 << BITS, -1, np.int64)
    place[chosen] = np.arange(len(chosen))
    random = np.random.default_rng(7)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    bias, weights, vectors = float(np.log(share / (1 - share))), np.zeros(len(chosen)), random.normal(0, 0.05, (len(chosen), FACTORS))
    past = [1e-6, np.full(len(chosen), 1e-6), np.full((len(chosen), FACTORS), 1e-6)]
    rows = [place[t][place[t] >= 0] for t in texts]
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at = rows[i]
            w, v = weights[at], vectors[at]
            total = v.sum(axis=0)
            margin = bias + w.sum() + (total @ total - (v * v).sum()) / 2
            slope = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
            past[0] += slope**2
            bias -= rate * slope / np.sqrt(past[0])
            if len(at):
                g, h = slope + decay * w, slope * (total - v) + decay * v
                past[1][at] += g * g
                past[2][at] += h * h
                weights[at] = w - rate * g / np.sqrt(past[1][at])
                vectors[at] = v - rate * h / np.sqrt(past[2][at])
    return Machine(bias, weights, vectors, place)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: int = 12_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> Machine:
    """A machine learned from at most ``rows`` labelled documents (whole texts); without any, all texts score 0.5.

    All terms of the sample are weighed up; :func:`fit_machine` says which get a weight.
    """
    sample = labelled_sample(docs, labels, label_col, rows, id_col, text_col).select(F.xxhash64("id").alias("id"), "text", "label")

    def terms(batches):
        for batch in batches:
            for part in slices(iter([batch])):
                buckets, text = text_terms(*flat_text(part.column(1)))
                pairs = np.unique(text << BITS | buckets)
                at = np.searchsorted(pairs, np.arange(part.num_rows + 1) << BITS).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array((pairs & (1 << BITS) - 1).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, part.column(2)], ["id", "buckets", "label"])

    def fit(batches):
        examples = [row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3)), strict=True)]
        examples.sort(key=lambda row: (row[0], row[2], row[1]))
        found = fit_machine([np.array(b, np.int64) for _, b, _ in examples], np.array([label for *_, label in examples]))
        vectors = pa.array(found.vectors.tolist(), pa.list_(pa.float64()))
        buckets = np.flatnonzero(found.place >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(found.weights), vectors], ["bucket", "weight", "vector"])
        last = [pa.array([-1], pa.int64()), pa.array([found.bias]), pa.array([[]], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(last, ["bucket", "weight", "vector"])

    counted = sample.mapInArrow(terms, "id long, buckets array<int>, label double")
    learned = counted.repartition(1).mapInArrow(fit, "bucket long, weight double, vector array<double>").collect()
    known = sorted((r.bucket, r.weight, r.vector) for r in learned if r.bucket >= 0)
    place = np.full(1 << BITS, -1, np.int64)
    place[[b for b, *_ in known]] = np.arange(len(known))
    bias = next((r.weight for r in learned if r.bucket < 0), 0.0)
    return Machine(bias, np.array([w for _, w, _ in known]), np.array([v for *_, v in known]).reshape(-1, FACTORS), place)


def score_toxicity(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is more toxic) of every whole text; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        return [shared.value.score(*text_terms(data, offsets), len(offsets) - 1)]

    return per_text(docs, id_col, text_col, [StructField("score", DoubleType())], lambda: compute)
