"""Near-duplicate texts by SimHash: fingerprints, and all links within a bit distance through a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from reelpulse.llm.graph import connected_components, local_roots
from reelpulse.llm.text_batches import per_text

FAN_OUT = 8
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """The SimHash of a text: a bit is 1 if set in over half of the hashes of its shingles, repeats included.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    shorter text is one shingle; a text without words gives 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(parts) - words + 1)].tolist()
    ends = ends[min(words, len(parts)) - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        span = zip(starts[i : i + SHINGLES_AT_ONCE], ends[i : i + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in span], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The SimHash of every whole text as a signed 64-bit ``fingerprint`` beside ``id_col``; null texts count as empty."""

    def compute(data: np.ndarray, offsets: np.ndarray) -> list:
        flat = data.tobytes()
        codes = [fingerprint(flat[a:b], words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        return [np.array(codes, np.uint64).view(np.int64)]

    return per_text(docs, id_col, text_col, [StructField("fingerprint", LongType())], lambda: compute)


def gray_rank(code: Column) -> Column:
    """The place of a 64-bit code in Gray order, where neighbours differ in one bit (as a signed number)."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _splits(bits: int, parts: int) -> list[int]:
    """Masks that cut the set bits of ``bits`` into ``parts`` runs of nearly equal size."""
    places = [i for i in range(64) if bits >> i & 1]
    return [sum(1 << i for i in run.tolist()) for run in np.array_split(places, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_pairs(codes: np.ndarray, groups: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j, of codes of the same group that differ in at most ``distance`` bits, in blocks.

    ``codes`` stand in Gray order within each group. The index over them is a
    tree of runs of neighbours: a node keeps the bits that all codes below it
    share. A search goes down from the root of its group, adds up the
    differences in the bits that each node shares beyond its parent, and drops
    the node with all codes below once the sum is too large.
    """
    n = len(codes)
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    within = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    levels = []  # from single codes up: first code, end, shared bits, their values
    step = 1
    while True:
        starts = np.flatnonzero(within % step == 0)
        every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
        levels.append((starts, np.append(starts[1:], n), ~(every ^ some), every))
        if len(starts) == len(first):
            break
        step *= FAN_OUT
    top = levels[-1]
    for a in range(0, n, 1 << 12):
        query = np.arange(a, min(n, a + (1 << 12)))
        node = np.searchsorted(top[0], query, "right") - 1
        seen, lost = np.zeros(len(query), np.uint64), np.zeros(len(query), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            starts, ends, shared, values = levels[depth]
            lost = lost + np.bitwise_count((codes[query] ^ values[node]) & shared[node] & ~seen)
            keep = (lost <= distance) & (ends[node] > query + 1)
            query, node, lost = query[keep], node[keep], lost[keep]
            if depth == 0:
                break
            seen = shared[node]
            below = levels[depth - 1][0]
            child, last = np.searchsorted(below, starts[node]), np.searchsorted(below, ends[node])
            times = last - child
            query, seen, lost = (np.repeat(x, times) for x in (query, seen, lost))
            node = np.repeat(child - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))
        pair = starts[node] > query
        yield query[pair], starts[node][pair]


def link_codes(codes: DataFrame, distance: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct codes (``code``, named by ``node``) within ``distance`` bits.

    Two codes that differ in at most d bits agree in one of d + 1 runs of bits,
    and again in one of d + 1 runs of the rest. Each code is sent once for each
    of these (d + 1)^2 choices, so codes meet by the bits that they share and no task
    needs them all. A task returns links that connect its groups, never all pairs of a group.
    """
    masks = [(m, r) for m in _splits((1 << 64) - 1, distance + 1) for r in _splits(~m & (1 << 64) - 1, distance + 1)]
    routes = F.array(*(F.struct(F.lit(i).alias("run"), F.col("code").bitwiseAND(F.lit(_signed(m | r))).alias("bits")) for i, (m, r) in enumerate(masks)))
    parts = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = (
        codes.select("node", "code", F.explode(routes).alias("route"))
        .select("node", "code", F.xxhash64("route").alias("route"))
        .repartition(parts, "route")
        .sortWithinPartitions("route", gray_rank(F.col("code")))
    )

    def links(nodes: np.ndarray, code: np.ndarray, route: np.ndarray) -> pa.RecordBatch:
        same = route[1:] == route[:-1]
        grouped = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))
        nodes, code, route = nodes[grouped], code[grouped].view(np.uint64), route[grouped]
        root = np.arange(len(nodes))
        if len(nodes):
            for a, b in near_pairs(code, route, distance):
                root = local_roots(root, a, b)
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # the group at the end of a batch may go on in the next
        for batch in batches:
            rows = [c.to_numpy() for c in (batch.column(0), batch.column(1), batch.column(2))]
            if not len(rows[2]):
                continue
            cut = int(np.searchsorted(rows[2], rows[2][-1]))
            if cut:
                yield links(*map(np.concatenate, zip(*held, [x[:cut] for x in rows], strict=True)))
                held = []
            held.append([x[cut:] for x in rows])
        if held:
            yield links(*map(np.concatenate, zip(*held, strict=True)))

    return sent.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Texts link when their fingerprints differ in at most ``distance`` bits; a
    component is all that links reach, named by its smallest id. Equal
    fingerprints are searched as one code. Rows that repeat an id count once
    each; a null id never names a component unless all ids of it are null.
    """
    from reelpulse.llm.graph import written

    prints = written(fingerprints(docs, words, id_col, text_col), "fingerprints")
    codes = prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min(id_col).alias("first"))
    nodes = codes.select("code", F.col("code").alias("node"))
    found = connected_components(link_codes(nodes, distance))
    groups = codes.join(found, codes.code == found.node, "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    names = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "root").select("code", "component_id")
    return prints.join(named, prints.fingerprint == named.code).select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
