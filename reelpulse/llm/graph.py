"""Connected components of large graphs, and tables written on the way."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.session import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared scratch folder and read back: computed once, and safe from lost executors."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component, once the links (a, b) join the components of ``root``."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        low, high = np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        root = root.copy()
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) of every node on an edge (``a``, ``b``).

    Each round ties the larger neighbours of every node to its smallest one,
    then does the same for smaller neighbours; the graph turns into stars in
    about log(n) rounds, however long its chains are. Rounds write their edges, which are never
    more than before. Minima are pre-aggregated, so a node with very many
    neighbours doesn't bring them into one task. Nodes are integers; loops and
    repeated edges are fine.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        pairs = written(pairs, "edges")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.join(low, both.a == low.u).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        tied = large.join(small, large.a == small.u)
        pairs = (
            tied.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
            .unionByName(small.select(F.col("u").alias("a"), F.col("m").alias("b")))
            .where("a > b")
            .distinct()
        )
