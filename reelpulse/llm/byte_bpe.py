"""Byte-level BPE: exact encoding in linear time, and decoding.

Merging pairs by rank is the usual definition; it takes many passes over long
pieces. A token sequence is the one that merging gives exactly when every
two neighbours are what merging gives for their joined bytes. So the encoder
takes the longest token at each place, checks it against the token before it,
and steps back to shorter tokens where they don't fit. Neighbour checks are
remembered, and each place is left at most once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField

from reelpulse.llm.text_batches import PieceCodes, gather, per_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space beyond ASCII: texts that hold it are split whole.
WIDE_SPACE = regex.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class BytePairs:
    """One vocabulary: the rank of each byte string, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.trie = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.trie.add_word(token.decode("latin-1"), (len(token), i))
        self.trie.make_automaton()
        self.parts = {i: self._last_merge(t, i) for t, i in ranks.items() if len(t) > 1}
        self.merged = {pair: i for i, pair in self.parts.items() if pair}
        self.fits = lru_cache(1 << 16)(self._fits)

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read lines of a base64 byte string and its rank."""
        with open(path, "rb") as f:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})

    def _last_merge(self, token: bytes, own: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if merging never makes it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], own), i) for i in range(len(parts) - 1))
            if rank >= own:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two.

        Undo merges beside the seam, latest first. If the tokens that touch
        there could have merged earlier than what was undone, they would have.
        """
        earliest = len(self.ranks) + 1
        while True:
            if self.merged.get((left, right), earliest) < earliest:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if not a and not b:
                return True
            # Of equal ranks the left one merges first, so it counts as the earlier.
            if a and (not b or left > right):
                earliest, left = left, a[1]
            else:
                earliest, right = right + 1, b[0]

    def encode(self, piece: bytes) -> list[int]:
        """The ids that merging by rank gives for ``piece``."""
        whole = self.ranks.get(piece)
        if whole is not None and (len(piece) == 1 or self.parts[whole]):
            return [whole]
        longest: list = [None] * len(piece)
        for end, found in self.trie.iter(piece.decode("latin-1")):
            longest[end + 1 - found[0]] = found
        dead = bytearray(len(piece) + 1)
        ids: list[int] = []
        sizes: list[int] = []
        at, (size, token) = 0, longest[0]
        while True:
            if not dead[at + size] and (not ids or self.fits(ids[-1], token)) and (size == 1 or self.parts[token]):
                ids.append(token)
                sizes.append(size)
                at += size
                if at == len(piece):
                    return ids
                size, token = longest[at]
                continue
            size -= 1
            while size and piece[at : at + size] not in self.ranks:
                size -= 1
            if size:
                token = self.ranks[piece[at : at + size]]
            else:  # nothing fits here: leave this place for good and shorten the token before it
                dead[at] = 1
                token, size = ids.pop(), sizes.pop()
                at -= size


@lru_cache(4)
def vocabulary(path: str) -> BytePairs:
    """The vocabulary of a rank file, built once per Python process."""
    return BytePairs.from_file(path)


class Encoder:
    """Encodes slices of texts, each match of the split pattern by itself."""

    def __init__(self, rank_file: str, pattern: str):
        self.vocabulary, self.split = vocabulary(rank_file), regex.compile(pattern)
        self.codes = PieceCodes(lambda pieces: [self.encode(p.decode()) for p in pieces], 300_000)

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.split.findall(text) for i in self.vocabulary.encode(piece.encode())]

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids and each text's offset in them."""
        if not WIDE_SPACE.search(data.tobytes().decode()):
            return self.codes.ids(data, offsets)
        ids = [np.empty(0, np.uint32)]
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            text = data[a:b].tobytes().decode()
            wide = WIDE_SPACE.search(text)
            ids.append(np.array(self.encode(text), np.uint32) if wide else self.codes.ids(data[a:b], np.array([0, b - a]))[0])
        return np.concatenate(ids), np.cumsum([len(x) for x in ids])


def encode_texts(
    docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The BPE ids of every whole text beside ``id_col``: ``ids``, as little-endian unsigned 32-bit integers.

    One row per input row; null and empty texts have no ids. Each match of
    ``pattern`` is encoded by itself; strings of special tokens are plain text.
    """

    def make():
        encoder = Encoder(rank_file, pattern)

        def compute(data, offsets):
            ids, at = encoder.ids(data, offsets)
            return [_binary(ids.astype("<u4").view(np.uint8), 4 * at)]

        return compute

    return per_text(docs, id_col, text_col, [StructField("ids", BinaryType())], make)


def decode_ids(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes (``decoded``) that each row's ids stand for; null or no ids give no bytes."""

    def make():
        with open(rank_file, "rb") as f:
            tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pool, lengths = np.frombuffer(b"".join(table), np.uint8), np.fromiter(map(len, table), np.int64, len(table))
        starts = np.cumsum(lengths) - lengths

        def compute(data, offsets):
            ids = np.ascontiguousarray(data).view("<u4")
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])
            return [_binary(gather(pool, starts[ids], lengths[ids]), ends[offsets // 4])]

        return compute

    return per_text(encoded, id_col, ids_col, [StructField("decoded", BinaryType())], make)


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One byte string for every two neighbouring ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)
