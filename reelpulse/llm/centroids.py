"""k-means over integer vectors with a distance matrix that is kept up to date instead of computed anew.

Each vector carries its exact integer dot product with every centroid. Between
two rounds a centroid moves in some components only; the products change by
those components times the move, and the squared distance follows from them:
|v|^2 - 2 v.c + |c|^2. All sums are of integers, so results don't depend on
how the rows are dealt out.

A round is one pass: it reads the vectors and products of the round before and
writes the new ones to the shared scratch folder, with each task's sums of the
vectors of every cluster, from which the next centroids follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelpulse.llm.graph import written
from reelpulse.session import scratch_dir

# Scaled components stay below this, so that squared distances of up to 1,024 components fit 64 bits.
LARGEST = 1 << 25


def _binary(rows: np.ndarray) -> pa.Array:
    """One byte string for each row of a two-dimensional array."""
    n, width = len(rows), rows.shape[1] * rows.itemsize
    cuts = pa.py_buffer((np.arange(n + 1) * width).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, cuts, pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """Equally long byte strings as the rows of a matrix."""
    if not len(column):
        return np.empty((0, width), kind)
    _, cuts, data = column.buffers()
    first = np.frombuffer(cuts, np.int32)[column.offset]
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, kind, len(column) * width, first).reshape(-1, width) if first % size == 0 else np.frombuffer(
        bytes(memoryview(data)[first : first + len(column) * width * size]), kind
    ).reshape(-1, width)


def integer_vectors(vectors: DataFrame, size: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``ints`` (``floor(scale * x)`` of each component, 32-bit little-endian) of all usable vectors.

    Left out are vectors that are null, have not exactly ``size`` components,
    or hold a component that is null, not finite, or 2^25 or more once scaled.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(F.size("vector") == size)
    schema = StructType([source.schema["id"], *StructType.fromDDL("ints binary").fields])

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
            whole = np.floor(flat * scale)
            good = (np.abs(whole) < LARGEST).all(axis=1)  # false for nulls, which arrive as NaN
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), _binary(whole[good].astype("<i4"))], ["id", "ints"])

    return source.mapInArrow(scaled, schema)


def first_centroids(points: DataFrame, k: int, seed: str, size: int) -> np.ndarray:
    """The ``k`` vectors whose id, written after ``seed``, has the smallest SHA-256; fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    chosen = points.orderBy(order.asc_nulls_last(), "ints").limit(k).collect()
    return np.array([np.frombuffer(r.ints, "<i4") for r in chosen], np.int64).reshape(-1, size)


def _pass(points: DataFrame, old: np.ndarray | None, new: np.ndarray) -> DataFrame:
    """The matrix after the centroids went from ``old`` to ``new``, and the sums of each task's clusters.

    A row with ``id`` and ``ints`` is a vector, with its ``products``, nearest
    ``cluster`` and ``distance``; a row with ``total`` holds a task's count and sum of one cluster.
    """
    k, size = new.shape
    moves = new - (np.zeros_like(new) if old is None else old)
    changed = [np.flatnonzero(move) for move in moves]
    norms = (new * new).sum(axis=1)
    kind = points.schema["id"].dataType
    fields = "ints binary, products binary, cluster int, distance long, total array<long>"
    schema = StructType([StructField("id", kind), *StructType.fromDDL(fields).fields])

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, like = np.zeros((k, size), np.int64), np.zeros(k, np.int64), None
        for batch in batches:
            n, like = batch.num_rows, batch.column(0).type
            ints = _matrix(batch.column(1), "<i4", size).astype(np.int64)
            products = np.zeros((n, k), np.int64) if old is None else _matrix(batch.column(2), "<i8", k).copy()
            for j, at in enumerate(changed):
                if len(at):
                    products[:, j] += ints[:, at] @ moves[j, at]
            distances = (ints * ints).sum(axis=1)[:, None] - 2 * products + norms
            cluster = distances.argmin(axis=1)
            for j in range(k):
                sums[j] += ints[cluster == j].sum(axis=0)
            counts += np.bincount(cluster, minlength=k)
            columns = [batch.column(0), batch.column(1), _binary(products.astype("<i8")), pa.array(cluster.astype(np.int32))]
            columns += [pa.array(distances[np.arange(n), cluster]), pa.nulls(n, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
        seen = np.flatnonzero(counts)
        if len(seen):
            totals = pa.array([[int(counts[j]), *sums[j].tolist()] for j in seen], pa.list_(pa.int64()))
            none = [pa.nulls(len(seen), t) for t in (like, pa.binary(), pa.binary())]
            columns = [*none, pa.array(seen.astype(np.int32)), pa.nulls(len(seen), pa.int64()), totals]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return points.select("id", "ints", *([] if old is None else ["products"])).mapInArrow(update, schema)


def _next_centroids(matrix: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    parts = matrix.where("total IS NOT NULL").select("cluster", F.posexplode("total").alias("at", "value"))
    new, counts = centroids.copy(), {}
    rows = parts.groupBy("cluster", "at").agg(F.sum("value").alias("value")).collect()  # k * (size + 1) numbers
    counts = {r["cluster"]: r["value"] for r in rows if r["at"] == 0}
    for r in rows:
        if r["at"]:
            new[r["cluster"], r["at"] - 1] = r["value"] // counts[r["cluster"]]
    return new


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: str = "3:",
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``id_col``, ``cluster`` and squared ``distance`` of every usable vector, and the final centroids.

    Vectors become integers (:func:`integer_vectors` says which are left out).
    The centroids start as ``k`` of them (:func:`first_centroids`); each round
    assigns every vector to the nearest centroid (ties: the smaller number) and
    moves it to the floor of its vectors' mean. At the end all are assigned once
    more. Rounds stop early when no centroid moved, as nothing changes after
    that. Repeated ids are vectors of their own; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    points = written(integer_vectors(vectors, size, scale, id_col, vector_col), "vectors")
    centroids = first_centroids(points, k, seed, size)
    if not len(centroids):
        return points.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    last, path, matrix = None, None, points
    for done in range(rounds + 1):
        step = _pass(matrix, last, centroids)
        before, path = path, scratch_dir(spark, "distances")
        step.write.option("compression", "zstd").parquet(path)
        matrix = spark.read.schema(step.schema).parquet(path)
        if before:  # only the newest matrix is needed, so the scratch folder holds two at most
            _delete_own(spark, before)
        last = centroids
        centroids = _next_centroids(matrix, centroids) if done < rounds else centroids
        matrix = matrix.where("total IS NULL")
        if (centroids == last).all():
            break
    return matrix.select(F.col("id").alias(id_col), "cluster", "distance"), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
