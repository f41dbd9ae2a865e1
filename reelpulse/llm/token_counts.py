"""Token counts of whole texts, without keeping any token.

Texts are cut where the tokeniser never joins two characters, so a long text is
never encoded in one piece, and the distinct pieces are encoded in batches of
about equal bytes. Only their lengths are kept: natural text repeats its words,
so most pieces are counted once and then looked up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from reelpulse.llm.text_batches import chunk_cuts, distinct_pieces, per_text

BATCH_BYTES = 256 << 10
REMEMBERED_BYTES = 100  # longer pieces hardly ever come again
REMEMBERED_PIECES = 800_000


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cuts of :func:`chunk_cuts` but those right after a Unicode space, which tokenisers join with the spaces behind it."""
    cuts = chunk_cuts(data, offsets)
    a, b, c = (data[np.maximum(cuts - i, 0)] if len(data) else np.zeros(len(cuts), np.uint8) for i in (3, 2, 1))
    wide = (b == 0xC2) & ((c == 0x85) | (c == 0xA0)) & (cuts > 1)
    general = (b == 0x80) & (((c >= 0x80) & (c <= 0x8A)) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF)) | (b == 0x81) & (c == 0x9F)
    wide |= ((a == 0xE2) & general | (a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE3) & (b == 0x80) & (c == 0x80)) & (cuts > 2)
    return cuts[~wide | np.isin(cuts, offsets)]


def byte_batches(pieces: list[bytes], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """``pieces`` in order, in lists of about ``limit`` bytes; a longer piece comes alone."""
    batch: list[bytes] = []
    size = 0
    for piece in pieces:
        if batch and size + len(piece) > limit:
            yield batch
            batch, size = [], 0
        batch.append(piece)
        size += len(piece)
    if batch:
        yield batch


def load_counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """The function that counts the tokens of each text, and whether texts may be cut before white space.

    A ``.json`` file is read by the tokenizers library, a ``.model`` file by
    sentencepiece, which puts a mark before every text and so needs it whole.
    No begin, end or padding token is added and nothing is truncated.
    """
    if path.endswith(".model"):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)], False
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], True


class TokenCounter:
    """Counts the tokens of slices of texts; remembers the counts of short pieces."""

    def __init__(self, path: str):
        self.count, self.divisible = load_counter(path)
        self.known: dict[bytes, int] = {}

    def lengths(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each piece."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        once: dict[bytes, int] = {}
        for batch in byte_batches(new):
            for piece, n in zip(batch, self.count([p.decode() for p in batch]), strict=True):
                (self.known if len(piece) <= REMEMBERED_BYTES else once)[piece] = n
        return np.fromiter((self.known[p] if p in self.known else once[p] for p in pieces), np.int64, len(pieces))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list:
        sizes = np.diff(offsets)
        if not len(data):
            return [sizes, np.zeros(len(sizes), np.int64)]
        cuts = safe_cuts(data, offsets) if self.divisible else np.unique(offsets)
        pieces, number = distinct_pieces(data, cuts)
        ends = np.concatenate([[0], np.cumsum(self.lengths(pieces)[number])])
        return [sizes, np.diff(ends[np.searchsorted(cuts, offsets)])]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, one row per input row.

    Null and empty texts have none of either. Strings of special tokens inside
    a text are treated as the tokeniser's file has it by default.
    """
    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    return per_text(docs, id_col, text_col, fields, lambda: TokenCounter(tokenizer_file))
