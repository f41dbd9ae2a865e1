"""Near-duplicate vectors, found by searching a flat proximity graph.

Vectors are dealt to clusters that overlap: a cluster also gets every vector
that can be a near-duplicate of one of its own. Each cluster links its vectors
to a few near and diverse neighbours, and the neighbour lists of a vector from
all its clusters are united. A search walks from the cluster's central vector
towards the query and, once in range, spreads through everything in range.
A large cluster is cut into blocks with a graph each. The vectors of every
block search the graphs of all blocks, each pair of blocks in a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.graph import connected_components, local_roots, written

CENTRES = 512  # at most
CLUSTER_ROWS = 1_500  # of the largest label, on average
BLOCK_ROWS = 20_000  # of a cluster that share a graph, on average
SAMPLE_ROWS = 8_192  # for the centres
NEIGHBOURS = 32  # of a vector in one cluster
CANDIDATES = 64  # from which they are chosen
SLACK = 1.2  # a neighbour makes another needless if it is this much closer to it than the vector is
BEAM = 24
AUDITED = 20  # one search in so many is compared with all vectors of its cluster


def unit_rows(column: pa.Array | pd.Series) -> np.ndarray:
    """Vectors of equal length as double-precision rows of length one."""
    rows = np.stack([np.asarray(v, np.float64) for v in column])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def find_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` central directions of the sample, by a few rounds of k-means."""
    centres = sample[np.random.default_rng(3).permutation(len(sample))[:count]]
    for _ in range(6):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def memberships(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cluster, own) for each cluster whose own vectors may reach ``threshold`` with the row.

    Vectors that similar are at most ``reach`` apart. So if one is nearest to
    centre k, the other can prefer its own centre c by no more than ``reach`` times the distance of k and c.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    near = rows @ centres.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    row, cluster = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart[own])
    return row, cluster, cluster == own[row]


def build_graph(x: np.ndarray) -> np.ndarray:
    """Up to NEIGHBOURS neighbours of every row (-1 fills up): near ones first, none that a chosen one leads to."""
    n = len(x)
    graph = np.full((n, NEIGHBOURS), -1, np.int64)
    random = np.random.default_rng(n)
    for a in range(0, n, 256):
        rows = np.arange(a, min(n, a + 256))
        like = x[rows] @ x.T
        like[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-like, min(CANDIDATES // 2, n - 1), axis=1)[:, : CANDIDATES // 2]
        far = random.integers(0, n, (len(rows), CANDIDATES // 2))
        pool = np.concatenate([near, far], axis=1)
        value = np.take_along_axis(like, pool, axis=1)
        order = np.argsort(-value, axis=1, kind="stable")
        pool, value = np.take_along_axis(pool, order, axis=1), np.take_along_axis(value, order, axis=1)
        between = np.sqrt(np.maximum(0, 2 - 2 * np.matmul(x[pool], x[pool].transpose(0, 2, 1))))
        distance = np.sqrt(np.maximum(0, 2 - 2 * value))
        open_, used = pool != rows[:, None], np.zeros(len(rows), np.int64)
        for t in range(pool.shape[1]):
            take = np.flatnonzero(open_[:, t] & (used < NEIGHBOURS))
            graph[rows[take], used[take]] = pool[take, t]
            used[take] += 1
            open_[take] &= SLACK * between[take, t] > distance[take]
    return graph


def _spread(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, seen: np.ndarray, near: np.ndarray, threshold: float) -> None:
    """Follow the graph from everything in range to everything in range, for all queries at once; fills ``near``."""
    query, node = np.nonzero(near)
    while len(query):
        found = []
        for a in range(0, len(query), 1 << 14):
            q, to = np.repeat(query[a : a + (1 << 14)], graph.shape[1]), graph[node[a : a + (1 << 14)]].ravel()
            new = np.flatnonzero((to >= 0) & ~seen[q, to])
            key = np.unique(q[new] * len(x) + to[new])
            q, to = key // len(x), key % len(x)
            seen[q, to] = True
            close = np.einsum("ij,ij->i", x[queries[q]], x[to]) >= threshold
            found.append((q[close], to[close]))
        query, node = (np.concatenate(p) for p in zip(*found, strict=True))
        near[query, node] = True


def search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, threshold: float) -> np.ndarray:
    """For each query row, which rows it finds at ``threshold`` or more (a boolean matrix)."""
    count, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((count, len(x)), bool)
    seen[:, start] = True
    beam = np.full((count, BEAM), start)
    value = np.full((count, BEAM), -3.0)
    value[:, 0] = x[queries] @ x[start]
    near = np.zeros((count, len(x)), bool)
    near[:, start] = value[:, 0] >= threshold
    done = value < -2
    while True:
        score = np.where(done, -3, value)
        best = score.argmax(axis=1)
        active = np.flatnonzero((score[rows, best] > -3) & (near.sum(axis=1) == 0))
        if not len(active):
            break
        done[active, best[active]] = True
        to = graph[beam[active, best[active]]]
        new = (to >= 0) & ~seen[active[:, None], to]
        likeness = np.where(new, np.einsum("ijk,ik->ij", x[to], x[queries[active]]), -3)
        i, j = np.nonzero(new)
        seen[active[i], to[i, j]] = True
        i, j = np.nonzero(likeness >= threshold)
        near[active[i], to[i, j]] = True
        merged = np.concatenate([value[active], likeness], axis=1)
        top = np.argpartition(-merged, BEAM - 1, axis=1)[:, :BEAM]
        value[active] = np.take_along_axis(merged, top, axis=1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], to], axis=1), top, axis=1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], axis=1), top, axis=1)
    _spread(x, graph, queries, seen, near, threshold)
    return near


def find_links(
    x: np.ndarray, graph: np.ndarray, asking: np.ndarray, held: np.ndarray, copies: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """How many vectors of a block each asking row links with, a smallest connected row for each row, and the recall.

    ``held`` tells which rows are in the block; the graph leads to no others.
    The recall is measured on a part of the searches. If they missed anything,
    all is compared exactly instead.
    """
    links, root = np.zeros(len(x), np.int64), np.arange(len(x))
    inside = np.flatnonzero(held)
    if not len(inside):
        return links, root, 1.0
    start = int(inside[(x[inside] @ x[inside].mean(axis=0)).argmax()])
    block = int(np.clip(6e6 / len(x), 1, 512))

    def tally(find) -> float:
        links[:], root[:] = 0, np.arange(len(x))
        wanted = met = 0
        for a in range(0, len(asking), block):
            queries = asking[a : a + block]
            near = find(queries)
            near[np.arange(len(queries)), queries] = False
            audited = np.arange(-a % AUDITED, len(queries), AUDITED)
            truth = (x[queries[audited]] @ x.T >= threshold) & held
            truth[np.arange(len(audited)), queries[audited]] = False
            wanted, met = wanted + truth.sum(), met + (truth & near[audited]).sum()
            links[queries] = near @ copies
            i, j = np.nonzero(near)
            root[:] = local_roots(root, queries[i], j)
        return met / wanted if wanted else 1.0

    recall = tally(lambda queries: search(x, graph, queries, start, threshold))
    if recall < 1:
        tally(lambda queries: (x[queries] @ x.T >= threshold) & held)
    return links, root, recall


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``n_links``, ``component_id``, ``kept`` and ``recall`` of every vector.

    Two vectors of the same label link at a cosine of ``threshold`` or more;
    a component is what links reach, named by its smallest id, and that vector
    is kept. Equal vectors are searched as one. A vector that is null, empty,
    zero, holds a null or non-finite value, or has no label links with nothing.
    Rows that repeat an id count as one vector (that of the smallest label and values); rows without id are
    left out. ``recall`` is what the graph search of the vector's cluster found
    before the exact check (null outside of clusters), in a cluster of several blocks the lowest of the
    vector's searches. Vectors of a label must have one length.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector")
    usable = "label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    rows = written(rows.withColumn("usable", F.expr(f"coalesce({usable}, false)")), "vectors")
    classes = rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = written(classes, "classes")
    largest = classes.groupBy("label", F.size("vector").alias("n")).count().agg(F.max("count")).first()[0] or 0
    members = _in_blocks(written(_deal(classes, largest, threshold), "members"))
    lists = members.groupBy("label", "cluster", "block").applyInPandas(_neighbours, "node long, neighbours array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        nodes, held = group["node"].to_numpy(), group["held"].to_numpy(bool)
        width = max(map(len, group["neighbours"]))
        graph = np.full((len(nodes), max(1, width)), -1, np.int64)
        for i, neighbours in enumerate(group["neighbours"]):
            place = np.searchsorted(nodes, neighbours).clip(max=len(nodes) - 1)
            place = place[(nodes[place] == neighbours) & held[place]]
            graph[i, : len(place)] = place
        copies = group["copies"].to_numpy()
        asks = group["asks"].to_numpy(bool)
        found, root, recall = find_links(unit_rows(group["vector"]), graph, np.flatnonzero(asks), held, copies, threshold)
        out = {"a": nodes, "b": nodes[root], "asks": asks, "n_links": found + (copies - 1) * held, "recall": recall}
        return pd.DataFrame(out)

    schema = "a long, b long, asks boolean, n_links long, recall double"
    # Each block of vectors meets each block of its cluster once: as the block that asks and as the one that is searched.
    turns = """flatten(transform(sequence(0L, blocks - 1), t -> IF(t = block,
        array(struct(block AS searched, block AS asking, true AS held, own AS asks)),
        array(struct(block AS searched, t AS asking, true AS held, false AS asks),
              struct(t AS searched, block AS asking, false AS held, own AS asks)))))"""
    met = members.join(united, "node").withColumn("turn", F.explode(F.expr(turns))).where("turn.held OR turn.asks")
    met = met.select("label", "cluster", "node", "vector", "copies", "neighbours", "turn.*")
    found = written(met.groupBy("label", "cluster", "searched", "asking").applyInPandas(links, schema), "links")
    roots = connected_components(found)
    counted = found.where("asks").groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("n_links"), F.min("recall").alias("recall"))
    named = classes.join(counted, "first").join(roots, F.col("first") == F.col("node"), "left")
    named = named.select("label", "vector", "n_links", "recall", F.coalesce("root", "first").alias("component_id"))
    linked = rows.where("usable").join(named, ["label", "vector"]).select("id", "n_links", "component_id", "recall")
    alone = rows.where("NOT usable").selectExpr("id", "0L AS n_links", "id AS component_id", "CAST(NULL AS DOUBLE) AS recall")
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"), "recall")


def _neighbours(group: pd.DataFrame) -> pd.DataFrame:
    """The neighbour lists that one block of a cluster gives its vectors."""
    group = group.sort_values("node", ignore_index=True)
    nodes = group["node"].to_numpy()
    graph = build_graph(unit_rows(group["vector"]))
    return pd.DataFrame({"node": nodes, "neighbours": [nodes[g[g >= 0]] for g in graph]})


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` with the number of ``blocks`` of their cluster and their own ``block``, by a hash."""
    large = members.groupBy("label", "cluster").count().where(F.col("count") > BLOCK_ROWS)
    large = large.selectExpr("label", "cluster", f"CAST(ceil(count / {BLOCK_ROWS}) AS LONG) AS blocks")
    rows = members.join(F.broadcast(large), ["label", "cluster"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    return rows.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))


def _deal(classes: DataFrame, largest: int, threshold: float) -> DataFrame:
    """One row for every cluster that a vector belongs to. The centres are learned from a bounded sample."""
    sample = classes.orderBy(F.xxhash64("first")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    lengths = {len(v) for v in sample}
    count = int(np.clip(largest // CLUSTER_ROWS, 1, CENTRES))
    centres = {n: find_centres(unit_rows([v for v in sample if len(v) == n]), count) for n in sorted(lengths)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["vector"].map(len)
            for n, rows in batch.groupby(sizes, sort=True):
                known = centres.get(n)
                x = unit_rows(rows["vector"])
                row, cluster, own = memberships(x, np.eye(1, n) if known is None else known, threshold)
                part = rows.iloc[row]
                yield pd.DataFrame(
                    {"label": part["label"], "cluster": cluster + (n << 16), "node": part["first"], "vector": part["vector"], "copies": part["copies"], "own": own}
                )

    label = classes.schema["label"].dataType.simpleString()
    return classes.mapInPandas(run, f"label {label}, cluster long, node long, vector array<double>, copies long, own boolean")
