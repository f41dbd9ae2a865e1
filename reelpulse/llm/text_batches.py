"""Whole texts as flat byte arrays, for operators that run vectorised inside Spark tasks.

Arrow hands a task thousands of texts as one buffer plus offsets. The helpers
here work on that buffer directly, a few megabytes at a time, so memory is
bounded by the slice (or by one very long text) and no per-character Python
runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 8 << 20

# ASCII white space: space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Each byte with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return flat, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts (second column) hold about ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        _, at = flat_text(batch.column(1))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables of about ``rows`` rows that never part equal values of it."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        key = batch.column(0).to_numpy()
        if size >= rows and batch.num_rows:
            last = held[-1].column(0)[-1].as_py()
            cut = int(np.argmax(key != last)) if (key != last).any() else None
            if cut is not None:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def per_text(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    fields: list[StructField],
    make: Callable[[], Callable[[np.ndarray, np.ndarray], list]],
) -> DataFrame:
    """``id_col`` and the computed ``fields`` of every row, one output row per input row.

    ``make()`` runs once per task and returns the function that maps a slice of
    texts (bytes, offsets) to one array per field. Only the two named columns
    are read, so other columns of ``docs`` never clash with the new ones.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([StructField("id", source.schema["id"].dataType), *fields])
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for part in slices(batches):
            columns = compute(*flat_text(part.column(1)))
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["id", *names])
        # Python workers outlive their tasks: what one leaves would count against every later stage.
        part = columns = compute = None
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``pool[s : s + n]`` for every (s, n), end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct byte strings between consecutive ``cuts``, and the number of its string for each piece."""
    pieces = pa.BinaryArray.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    coded = pieces.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def chunk_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cuts before each run of white space, before a closing ``.`` or ``,`` after an ASCII letter or digit, and at text ends.

    Tokenisers that never join a character to the white space after it, nor
    letters to punctuation, give a text the same tokens whole or cut here.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    if n > 1:
        space = IS_SPACE[data]
        cut[1:n] |= space[1:] & ~space[:-1]
        stop = np.flatnonzero((data == 0x2E) | (data == 0x2C))
        stop = stop[(stop > 0)]
        before = data[stop - 1]
        closing = ((before | 0x20) >= 0x61) & ((before | 0x20) <= 0x7A) | (before >= 0x30) & (before <= 0x39)
        last = np.append(space, True)[stop + 1] | cut[stop + 1]
        cut[stop[closing & last]] = True
    cut[n] = True
    cut[0] = True
    return np.flatnonzero(cut)


class PieceCodes:
    """Token ids of text pieces, each distinct piece encoded once while it is remembered.

    ``encode`` maps a list of new pieces to their id lists. Natural text repeats
    its words, so most pieces are found here. At ``limit`` pieces the memory
    starts afresh, which costs time but never changes a result.
    """

    def __init__(self, encode: Callable[[list[bytes]], list], limit: int = 800_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.known: dict = {}
        self.pool, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts, self.lengths = np.empty(1 << 14, np.int64), np.empty(1 << 14, np.int64)

    def learn(self, new: list[bytes]) -> None:
        for piece, ids in zip(new, self.encode(new), strict=True):
            n, at = len(ids), len(self.known)
            while self.used + n > len(self.pool):
                self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
            if at == len(self.starts):
                self.starts, self.lengths = (np.concatenate([x, np.empty_like(x)]) for x in (self.starts, self.lengths))
            self.pool[self.used : self.used + n] = ids
            self.starts[at], self.lengths[at] = self.used, n
            self.used += n
            self.known[piece] = at

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and the offset of each text's ids."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = chunk_cuts(data, offsets)
        pieces, number = distinct_pieces(data, cuts)
        if len(self.known) > self.limit:
            self.clear()
        new = [p for p in pieces if p not in self.known]
        if new:
            self.learn(new)
        code = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[number]
        lengths = self.lengths[code]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return gather(self.pool, self.starts[code], lengths), ends[np.searchsorted(cuts, offsets)]
