"""Benchmark items inside training documents, found by MinHash containment and verified on the words themselves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from reelpulse.llm.hashed_words import BASE, DIGIT, KIND, LETTER, mix, prefix_sums, span_hashes, word_spans
from reelpulse.llm.text_batches import flat_text, slices

FILTER_BITS = 22


def shingle_spans(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``words`` consecutive words (letters and digits) of each text, and the text it is in."""
    kinds = np.where(KIND[data] == DIGIT, LETTER, KIND[data])
    starts, ends = word_spans(kinds, offsets)
    word = kinds[starts] == LETTER
    starts, ends = starts[word], ends[word]
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes = span_hashes(prefix_sums(data), starts, ends)
    last = len(hashes) - words + 1
    if last <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    joined = hashes[:last]
    for i in range(1, words):
        joined = joined * np.uint64(BASE) + hashes[i : last + i]
    inside = text[words - 1 :] == text[:last]
    return mix(joined[inside]), text[:last][inside]


def word_shingles(text: str, words: int) -> set[tuple[str, ...]]:
    """The distinct runs of ``words`` words of a text in lower case."""
    data = text.encode()
    kinds = np.frombuffer(data, np.uint8)
    kinds = np.where(KIND[kinds] == DIGIT, LETTER, KIND[kinds])
    starts, ends = word_spans(kinds, np.array([0, len(data)]))
    parts = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if kinds[a] == LETTER]
    return set(zip(*(parts[i:] for i in range(words)), strict=False))


@dataclass
class Sketches:
    """MinHash sketches of items with shingles of one length: parallel arrays of hashes (sorted) and items."""

    words: int
    hashes: np.ndarray
    items: np.ndarray
    seen: np.ndarray  # a bit for the top bits of each hash

    def hits(self, hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Distinct (text, item) rows where a hash of the text is in the item's sketch."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        found, texts = hashes[maybe], texts[maybe]
        first, last = np.searchsorted(self.hashes, found), np.searchsorted(self.hashes, found, "right")
        times = last - first
        item = self.items[np.repeat(first - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))]
        return np.unique(np.stack([np.repeat(texts, times), item], axis=1), axis=0)


def build_sketches(texts: list[str], words: int, share: float) -> list[Sketches]:
    """Sketches of all texts, grouped by shingle length.

    Texts are put in classes by their number of distinct shingles, each up to a
    quarter larger than the last. A text keeps its smallest hashes, one more
    than the largest text of its class may miss at a containment of ``share``,
    so a document that contains it always holds one of them, however long the document is.
    """
    by_length: dict[int, tuple[list, list]] = {}
    for item, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        ends = np.array([0, len(data)])
        count = len(shingle_spans(data, ends, 1)[0])
        if not count:
            continue
        length = min(words, count)
        hashes = np.unique(shingle_spans(data, ends, length)[0])
        largest = int(1.25 ** np.ceil(np.log(len(hashes)) / np.log(1.25)) + 1e-9) + 1
        kept = hashes[: int((1 - share) * largest + 1e-9) + 1]
        rows = by_length.setdefault(length, ([], []))
        rows[0].append(kept)
        rows[1].append(np.full(len(kept), item))
    sketches = []
    for length, (hashes, items) in sorted(by_length.items()):
        every, item = np.concatenate(hashes), np.concatenate(items)
        order = np.argsort(every, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[every >> np.uint64(64 - FILTER_BITS)] = True
        sketches.append(Sketches(length, every[order], item[order], seen))
    return sketches


def find_contained(
    docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8, block_bytes: int = 4 << 20,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Items of which a document holds at least ``share`` of the distinct ``words``-word shingles, anywhere in it.

    One row per document row and item: ``id_col``, ``item_col`` (as text),
    ``n_shingles`` of the item, ``n_found`` of them, ``containment``. Case and
    punctuation don't count. An item with fewer words is one shingle; null and
    wordless items match nothing. Items are searched in blocks of at most ``block_bytes`` of
    text, each sent to all tasks; the documents are read once for each block and never shuffled.
    """
    known = items.select(F.col(item_col).cast("string").alias("item"), F.lower(item_text_col).alias("text")).where("text is not null").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * size // block_bytes))
    source = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    schema = StructType().add("id", source.schema["id"].dataType).add("item", "string")
    schema = schema.add("n_shingles", LongType()).add("n_found", LongType()).add("containment", DoubleType())
    found = None
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        here = source.mapInArrow(_search([r.item for r in rows], [r.text for r in rows], words, share, schema.names), schema)
        found = here if found is None else found.unionByName(here)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _search(names: list[str], texts: list[str], words: int, share: float, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = build_sketches(texts, words, share)
        shingles: dict[int, set] = {}
        for batch in slices(batches):
            data, offsets = flat_text(batch.column(1))
            out = []
            for group in groups:
                pairs = group.hits(*shingle_spans(data, offsets, group.words))
                held_by, held = -1, set()
                for text, item in pairs.tolist():
                    if text != held_by:
                        held_by, held = text, word_shingles(batch.column(1)[text].as_py(), group.words)
                    if item not in shingles:
                        shingles[item] = word_shingles(texts[item], group.words)
                    both = len(shingles[item] & held)
                    if both >= share * len(shingles[item]):
                        out.append((text, names[item], len(shingles[item]), both, both / len(shingles[item])))
            if out:
                rows, *rest = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, rest)], columns)

    return run
