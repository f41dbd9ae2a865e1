"""Removal of passages that stand earlier in the corpus, by suffix order over merged blocks.

Two equal strings of the wanted length have the same smallest hash among their
short substrings, at the same place: their anchor. So a text is cut into
blocks, each holding all strings that share one anchor, and only blocks with a
common anchor can have a string in common. Equal blocks count as one, at its
first place. The different blocks of an anchor are then put in one suffix
order: it starts from the order in which the blocks lie and is refined, a pair
of bytes at a time, like the interleave of Burrows-Wheeler transforms that are
merged. Strings that stay together to the full length are the repeated intervals.
An anchor with very many different blocks is not ordered in one piece: its strings
are dealt out by their own hashes, and each is compared with its earliest place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from reelpulse.llm.graph import written
from reelpulse.llm.hashed_words import prefix_sums, span_hashes
from reelpulse.llm.text_batches import flat_text, slices

ANCHOR = 20  # bytes
MERGED_BYTES = 4 << 20  # of blocks that are ordered at once
CROWDED = 10_000  # different blocks of one anchor, above which its strings are dealt out one by one
PLACE_BITS = 24  # of a position within a slice


def find_blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, block hash, text, start, stop) of all blocks; starts and stops are counted in their text.

    A block is the longest run of strings of ``length`` bytes with one anchor,
    the leftmost smallest hash of ANCHOR bytes in them.
    """
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums, at = prefix_sums(data), np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(sums, at, at + ANCHOR)
    if len(data) >> PLACE_BITS:  # one very long text: positions need more bits than the packed form has
        order = np.argsort(hashes >> np.uint64(PLACE_BITS), kind="stable")
        low = np.empty(len(hashes), np.uint64)
        low[order] = np.arange(len(hashes), dtype=np.uint64)
        back = order
    else:
        low, back = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | at.astype(np.uint64), None
    width, done = length - ANCHOR + 1, 1
    while 2 * done <= width:
        low = np.minimum(low[:-done], low[done:])
        done *= 2
    if done < width:
        low = np.minimum(low[: len(low) - (width - done)], low[width - done :])
    anchor = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64) if back is None else back[low.astype(np.int64)]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(text[: len(anchor)] == text[length - 1 :])
    anchor, text = anchor[start], text[start]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[: len(start)])
    stop = start[np.append(first[1:], len(start)) - 1] + length
    start, anchor, text = start[first], anchor[first], text[first]
    return hashes[anchor], span_hashes(sums, start, stop), text, start - offsets[text], stop - offsets[text]


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """``starts`` in the order of the ``length`` bytes (rounded up to even) that follow each in ``data``.

    In each round every position moves two bytes back, and a stable sort by
    these two bytes refines the order that the rounds before have found.
    """
    pair = data[:-1].astype(np.uint16) << 8 | data[1:]
    order = starts.astype(np.int32) + 2 * -(-length // 2)
    for _ in range(-(-length // 2)):
        order -= 2
        order = order[np.argsort(pair[order], kind="stable")]
    return order


def repeated_spans(
    blocks: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(block, start, stop) of the parts of blocks whose strings stand at an earlier (document, start) in another block."""
    data = np.frombuffer(b"".join(blocks) + bytes(length + 2), np.uint8)
    sizes = np.fromiter(map(len, blocks), np.int64, len(blocks))
    begin = np.cumsum(sizes) - sizes
    block = np.repeat(np.arange(len(blocks)), sizes)
    whole = np.arange(len(block)) - begin[block] <= sizes[block] - length
    order = suffix_order(data, np.flatnonzero(whole), length)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    new = np.ones(len(order), bool)
    for a in range(1, len(order), 1 << 16):
        b = min(len(order), a + (1 << 16))
        new[a:b] = (strings[order[a:b]] != strings[order[a - 1 : b - 1]]).any(axis=1)
    owner = block[order]
    place = np.unique(docs, return_inverse=True)[1][owner] << 32 | starts[owner] + order - begin[owner]
    first = np.flatnonzero(new)
    earliest = np.minimum.reduceat(place, first) if len(first) else place
    late = np.sort(order[place > np.repeat(earliest, np.diff(np.append(first, len(order))))])
    cut = np.flatnonzero(np.concatenate([[True], (late[1:] != late[:-1] + 1) | (block[late[1:]] != block[late[:-1]])])[: len(late)])
    last = late[np.append(cut[1:], len(late)) - 1] if len(late) else late
    owner = block[late[cut]]
    shift = starts[owner] - begin[owner]
    return owner, late[cut] + shift, last + shift + length


def late_strings(texts: DataFrame, anchors: list[int], length: int) -> DataFrame:
    """``doc`` and ``range`` of all strings with one of these anchors that also start earlier in the corpus."""
    shared = texts.sparkSession.sparkContext.broadcast(np.array(anchors, np.int64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            data, offsets = flat_text(batch.column(1))
            anchor, _, text, start, stop = find_blocks(data, offsets, length)
            own = np.flatnonzero(np.isin(anchor.view(np.int64), shared.value))
            count = stop[own] - start[own] - length + 1
            block = np.repeat(own, count)
            at = start[block] + np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
            begin = at + offsets[text[block]]
            string = span_hashes(prefix_sums(data), begin, begin + length)
            columns = [anchor[block].view(np.int64), string.view(np.int64), batch.column(0).take(pa.array(text[block])), at]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "string", "doc", "start"])

    # Both are written, so that the join can split a string that stands in very many places.
    strings = written(texts.mapInArrow(cut, "anchor long, string long, doc long, start long"), "strings")
    places = strings.groupBy("anchor", "string").agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = written(places.where("n > 1").select("anchor", "string", "first"), "first-places")
    late = strings.join(first, ["anchor", "string"]).where(F.struct("doc", "start") > F.col("first"))
    return written(late.selectExpr("doc", f"shiftleft(start, 32) | (start + {length}) AS range"), "late-strings")


def earlier_spans(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and its ``spans``: byte ranges made of ``length``-byte strings that start earlier in the corpus.

    A range is one number, its start times 2^32 plus its stop; ranges may overlap.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL AND octet_length(text) >= %d" % length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            anchor, block, text, start, stop = find_blocks(*flat_text(batch.column(1)), length)
            columns = [anchor.view(np.int64), block.view(np.int64), batch.column(0).take(pa.array(text)), start << 32 | stop]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "block", "doc", "range"])

    blocks = texts.mapInArrow(cut, "anchor long, block long, doc long, range long")
    # Written by itself, so that the join below deals out both of its sides and can split a frequent anchor.
    common = written(blocks.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    met = written(blocks.join(common, "anchor"), "blocks")

    classes = met.groupBy("anchor", "block").agg(F.min(F.struct("doc", "range")).alias("first"))
    classes = written(classes, "classes")
    several = written(classes.groupBy("anchor").count().where("count > 1"), "several")
    crowded = [r.anchor for r in several.where(F.col("count") > CROWDED).select("anchor").collect()]
    wanted = (
        classes.join(several.where(F.col("count") <= CROWDED).select("anchor"), "anchor")
        .groupBy(F.col("first.doc").alias("doc"))
        .agg(F.collect_list(F.struct("anchor", F.col("first.range").alias("range"))).alias("wanted"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (doc, wanted) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2), strict=True)):
                text = batch.column(1)[i].as_buffer()
                anchors, ranges = (wanted.values.field(n).to_numpy() for n in ("anchor", "range"))
                bytes_ = [text[r >> 32 : r & 0xFFFFFFFF].to_pybytes() for r in ranges.tolist()]
                columns = [pa.array(anchors), pa.array([doc] * len(ranges)), pa.array(ranges >> 32), pa.array(bytes_, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "start", "bytes"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            doc, start = table["doc"].to_numpy(), table["start"].to_numpy()
            block, begin, end = repeated_spans(table["bytes"].to_pylist(), doc, start, length)
            yield pa.RecordBatch.from_arrays([pa.array(doc[block]), pa.array(begin << 32 | end)], ["doc", "range"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = (
        texts.join(wanted, "doc")
        .select("doc", "text", "wanted")
        .mapInArrow(read, "anchor long, doc long, start long, bytes binary")
        .repartition(parts, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(merge, "doc long, range long")
    )
    # Every block goes but the first of its class, of which only the merged parts go.
    places = met.selectExpr("doc", "range AS block", "NULL AS first", "NULL AS part")
    places = places.union(classes.selectExpr("first.doc", "NULL", "first.range", "NULL"))
    places = places.union(merged.selectExpr("doc", "NULL", "NULL", "range"))
    if crowded:
        places = places.union(late_strings(texts, crowded, length).selectExpr("doc", "NULL", "NULL", "range"))
    lists = places.groupBy("doc").agg(*(F.collect_list(c).alias(c) for c in ("block", "first", "part")))
    return lists.select("doc", F.concat(F.array_except("block", "first"), "part").alias("spans"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in tables of about MERGED_BYTES that never part the rows of one anchor."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        anchors, sizes = batch.column(0).to_numpy(), np.diff(flat_text(batch.column(3))[1])
        done = 0
        for cut in [*(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]:
            if size + sizes[done:cut].sum() >= MERGED_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(done, cut - done)])
                held, size, done = [], 0, cut
        held.append(batch.slice(done))
        size += int(sizes[done:].sum())
    if size:
        yield pa.Table.from_batches(held)


def remove_repeats(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", carry_col: str | None = None, as_text: bool = False
) -> DataFrame:
    """``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in
    a document with a smaller id, or before in the same one. Strings are
    compared as they stand in the input, as UTF-8, and never across documents.
    Null texts count as empty. Rows without id are kept whole and compared with nothing; rows
    that repeat an id count as one document and should hold one text. With
    ``as_text``, ``kept`` is a string without the characters that a cut broke.
    ``carry_col`` names a column to return instead of the id.
    """
    spans = earlier_spans(docs, length, id_col, text_col)
    carried = carry_col or id_col
    rows = docs.select(F.col(carried).alias("id"), F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    joined = rows.join(spans, F.col("key") == F.col("doc"), "left").select("id", "text", "spans")
    kind = StringType() if as_text else BinaryType()
    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    schema = StructType([joined.schema["id"], StructField("kept", kind), *(StructField(n, LongType()) for n in names[1:])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = flat_text(batch.column(1))
            out = []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                text, ranges = data[a:b], batch.column(2)[i].values
                if not ranges:
                    out.append((text.tobytes(), b - a, 0, 0))
                    continue
                # How many ranges are open at each byte: those with one or more go.
                change = np.zeros(b - a + 1, np.int64)
                ranges = ranges.to_numpy()
                np.add.at(change, (ranges >> 32).clip(max=b - a), 1)
                np.add.at(change, (ranges & 0xFFFFFFFF).clip(max=b - a), -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                out.append((text[~gone].tobytes(), b - a, int(gone.sum()), runs))
            kept, *counts = zip(*out, strict=True)
            if as_text:
                kept = [k.decode(errors="ignore") for k in kept]
            columns = [pa.array(kept), *(pa.array(c, pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])

    return joined.mapInArrow(cut, schema).withColumnRenamed("id", carried)
