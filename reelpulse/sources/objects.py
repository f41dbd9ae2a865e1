"""Object listings: the media bucket as a table of ``key, size, uploaded``.

A bucket export (a manifest table) is the preferred input; this source lists
a mounted folder directly with Spark's ``binaryFile`` reader, reading only
file metadata (the content column is never selected, so no bytes are read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_folder_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively) as ``key`` (path relative to ``root``), ``size`` and ``uploaded``.

    ``binaryFile`` skips empty files and names starting with ``_`` or ``.``, so
    zero-byte objects are missing here; the bucket manifest table lists them.
    """
    base = root.rstrip("/") + "/"
    base = base[len("file:"):] if base.startswith("file:") else base
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = F.regexp_replace(F.col("path"), r"^file:(?=/)", "")
    return files.select(
        F.substring(path, len(base) + 1, 1 << 30).alias("key"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded"),
        F.lit(None).cast("string").alias("content_type"),
        F.lit(None).cast("string").alias("etag"),
    )
