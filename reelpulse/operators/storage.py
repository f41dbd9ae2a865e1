"""Media storage: object listings, existence checks for catalog keys, usage totals.

The bucket listing is a table ``key, size, uploaded, content_type, etag``;
overlapping listing pages repeat some objects as identical rows, so every
operator first keeps one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.common import with_scalars

STORAGE_PREFIXES = ("videos/", "thumbnails/")


def distinct_objects(objects: DataFrame) -> DataFrame:
    """One row per object key (listing copies removed)."""
    return objects.dropDuplicates(["key"])


def list_objects(objects: DataFrame, prefix: str = "", limit: int = 100) -> DataFrame:
    """The first ``limit`` objects under ``prefix`` in key order, and whether more remain.

    The prefix test reaches the Parquet scan as a pushed ``StringStartsWith``
    filter; the page is a top-k, and ``truncated`` compares the full match
    count with the page size.
    """
    matching = objects
    if prefix:
        matching = matching.filter(F.col("key").startswith(prefix))
    matching = distinct_objects(matching.select("key", "size", "uploaded", "content_type"))
    page = matching.orderBy("key").limit(limit).withColumn(
        "position", F.row_number().over(Window.orderBy("key")).cast("bigint")
    )
    more = matching.agg((F.count(F.lit(1)) > limit).alias("truncated"))
    return with_scalars(page, more).select("position", "key", "size", "uploaded", "content_type", "truncated")


def check_objects(videos: DataFrame, objects: DataFrame) -> DataFrame:
    """For every media key the catalog refers to (per kind), whether it exists and its stored facts."""
    keys = (
        videos.select(F.col("r2_key").alias("key"), F.lit("video").alias("kind"))
        .unionByName(videos.select(F.col("r2_thumbnail_key").alias("key"), F.lit("thumbnail").alias("kind")))
        .filter(F.col("key").isNotNull())
        .distinct()
    )
    objs = distinct_objects(objects.select("key", "size", "uploaded", "content_type")).withColumn("_found", F.lit(True))
    return keys.join(objs, "key", "left").select(
        "key", "kind", F.coalesce("_found", F.lit(False)).alias("exists"), "size", "uploaded", "content_type"
    )


def storage_stats(objects: DataFrame, prefixes: tuple[str, ...] = STORAGE_PREFIXES) -> DataFrame:
    """Object count and bytes per folder prefix and for the prefixes together; every row always present.

    One pass with conditional aggregates, then ``stack`` into rows, so empty
    folders still report zeros and there is no cap on the number of objects.
    """
    objs = distinct_objects(objects.select("key", "size"))
    aggs = []
    for i, p in enumerate(prefixes):
        hit = F.col("key").startswith(p)
        aggs += [F.count_if(hit).alias(f"n{i}"), F.coalesce(F.sum(F.when(hit, F.col("size"))), F.lit(0)).alias(f"b{i}")]
    one = objs.agg(*aggs)
    total_n = " + ".join(f"n{i}" for i in range(len(prefixes)))
    total_b = " + ".join(f"b{i}" for i in range(len(prefixes)))
    rows = ", ".join(f"'{p}', n{i}, b{i}" for i, p in enumerate(prefixes))
    expr = f"stack({len(prefixes) + 1}, {rows}, 'total', {total_n}, {total_b}) as (prefix, objects, bytes)"
    return one.selectExpr(expr).select("prefix", F.col("objects").cast("bigint"), F.col("bytes").cast("bigint"))


def unused_objects(objects: DataFrame, videos: DataFrame, live_events: DataFrame, base_url: str) -> DataFrame:
    """Objects that no video or live event refers to, by key or by a URL under ``base_url``.

    One reference is enough to keep an object, whatever the video's status.
    ``folder`` is the key up to its first slash. Nothing is deleted.
    """
    base = base_url.rstrip("/") + "/"
    keys = [F.col("r2_key"), F.col("r2_thumbnail_key")]
    urls = [F.when(F.col(c).startswith(base), F.substring(F.col(c), len(base) + 1, 1 << 30)) for c in ("video_url", "thumbnail_url", "preview_url")]
    shown = [F.when(F.col(c).startswith(base), F.substring(F.col(c), len(base) + 1, 1 << 30)) for c in ("banner_url", "thumbnail_url")]
    used = videos.select(F.explode(F.array(*keys, *urls)).alias("key")).unionByName(
        live_events.select(F.explode(F.array(*shown)).alias("key"))
    )
    return distinct_objects(objects.select("key", "size", "uploaded")).join(used.dropna().distinct(), "key", "left_anti").select(
        "key", F.when(F.col("key").contains("/"), F.concat(F.substring_index("key", "/", 1), F.lit("/"))).otherwise("").alias("folder"),
        "size", "uploaded",
    )
