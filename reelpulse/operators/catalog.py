"""Public catalog: home-page shelves, listings, search and category pages.

Shelves and pages are top-k queries: ``orderBy(...).limit(k)`` plans as a
``TakeOrderedAndProject`` that keeps ``k`` rows per task, so the cost is one
pruned scan of the catalog per shelf regardless of catalog size. Every
ordering ends with ``id`` ascending so results are deterministic, and
positions are numbered after the limit over at most ``k`` rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.core import any_like_ascii, like_ascii
from reelpulse.operators.common import with_scalars
from reelpulse.sources.tables import read_or_none

PUBLISHED = "published"


def published(videos: DataFrame) -> DataFrame:
    """Videos with status exactly ``published``."""
    return videos.filter(F.col("status") == PUBLISHED)


def tags_contain(*words: str) -> Column:
    """Any word occurs in the raw tags text, folding A–Z only (``live`` also matches ``delivery``)."""
    return reduce(lambda a, b: a | b, [F.coalesce(like_ascii("tags", w), F.lit(False)) for w in words])


def _cat(name: str) -> Column:
    return F.coalesce(F.col("category") == name, F.lit(False))


def newest_first() -> list[Column]:
    """Order: newest ``created_at`` first."""
    return [F.col("created_at").desc_nulls_last()]


def most_viewed() -> list[Column]:
    """Order: most views first."""
    return [F.col("views").desc_nulls_last()]


def most_liked() -> list[Column]:
    """Order: most likes first."""
    return [F.col("likes").desc_nulls_last()]


@dataclass(frozen=True)
class Shelf:
    key: str
    size: int
    where: Callable[[], Column] | None
    order: Callable[[str], list[Column]]
    short_list: bool = False


def _seeded(seed: str) -> list[Column]:
    return [F.md5(F.concat(F.lit(seed), F.col("id"))).asc()]


# The home page: section key, size, selection and ordering of each shelf, in page order.
HOME_SHELVES: list[Shelf] = [
    Shelf("hero", 5, None, lambda seed: []),
    Shelf("you_may_like", 18, None, _seeded),
    Shelf("keep_watching", 18, None, lambda seed: most_viewed()),
    Shelf("omg", 18, lambda: tags_contain("controversial", "viral", "omg"), lambda seed: most_viewed()),
    Shelf("world_watching", 18, lambda: _cat("world") | tags_contain("cambodia", "international"), lambda seed: newest_first()),
    Shelf("best_hit", 10, None, lambda seed: most_liked() + most_viewed(), short_list=True),
    Shelf("comedy", 18, lambda: _cat("comedy") | tags_contain("comedy", "funny"), lambda seed: newest_first()),
    Shelf("originals", 18, lambda: F.coalesce(F.col("is_original"), F.lit(False)), lambda seed: newest_first()),
    Shelf("events", 6, lambda: _cat("events") | tags_contain("event", "live"), lambda seed: newest_first()),
    Shelf("community", 18, lambda: _cat("community") | tags_contain("community"), lambda seed: most_liked()),
]
MY_LIST = "my_list"


def top_k(df: DataFrame, order: list[Column], k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of ``df`` in ``order`` (ties by ``id``), numbered ``position``."""
    full = order + [F.col("id").asc()]
    ranked = df.orderBy(*full)
    rows = ranked.offset(offset).limit(k) if offset else ranked.limit(k)
    return rows.withColumn("position", (F.row_number().over(Window.orderBy(*full)) + F.lit(offset)).cast("bigint"))


def featured_videos(videos: DataFrame, n: int = 5) -> DataFrame:
    """Hero videos: featured published ones in curated order; the most viewed only when none is featured.

    Both candidate lists are top-n queries; the fallback tier is kept only
    when the featured tier is empty.
    """
    pub = published(videos).select("id", "title", "featured_order", "featured", "created_at", "views", "likes")
    curated = top_k(
        pub.filter(F.coalesce(F.col("featured"), F.lit(False))),
        [F.col("featured_order").asc_nulls_first(), F.col("created_at").desc_nulls_last()], n,
    ).withColumn("tier", F.lit(1).cast("bigint"))
    fallback = top_k(pub, [F.col("views").desc_nulls_last(), F.col("likes").desc_nulls_last()], n).withColumn(
        "tier", F.lit(2).cast("bigint")
    )
    both = curated.unionByName(fallback)
    best = both.agg(F.min("tier").alias("best_tier"))
    return with_scalars(both, best).filter(F.col("tier") == F.col("best_tier")).select(
        "position", "id", "title", "featured_order", "tier"
    )


def shelf(videos: DataFrame, spec: Shelf, seed: str = "home") -> DataFrame:
    """One shelf's videos in order, numbered ``position``."""
    if spec.key == "hero":
        return featured_videos(videos, spec.size).select("position", F.col("id"))
    pub = published(videos)
    if spec.where is not None:
        pub = pub.filter(spec.where())
    return top_k(pub, spec.order(seed), spec.size).select("position", "id")


def section_shelf(videos: DataFrame, section_key: str, seed: str = "home") -> DataFrame:
    """One home-page shelf by its section key (``position, id``); an unknown key gets the latest shelf."""
    specs = {s.key: s for s in HOME_SHELVES}
    if section_key not in specs:
        return shelf_latest(videos).select("position", "id")
    return shelf(videos, specs[section_key], seed)


def browse_home(videos: DataFrame, seed: str = "home") -> DataFrame:
    """The home page: ten ordered shelves, one row per (shelf, position); ``my_list`` (shelf 11) has no rows."""
    parts = []
    for i, spec in enumerate(HOME_SHELVES, start=1):
        parts.append(
            shelf(videos, spec, seed).select(
                F.lit(i).cast("bigint").alias("shelf"), F.lit(spec.key).alias("section_key"), "position",
                F.col("id").alias("video_id"), F.lit(spec.short_list).alias("short_list"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def home_shelves_nested(videos: DataFrame, seed: str = "home") -> DataFrame:
    """The home page as one row holding ``shelves``: every shelf in order with its video ids, then ``my_list``."""
    rows = browse_home(videos, seed)
    per_shelf = rows.groupBy("shelf", "section_key", "short_list").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "video_id"))), lambda x: x["video_id"]).alias(
            "video_ids"
        )
    )
    keys = F.array(
        *[
            F.struct(F.lit(i).cast("bigint").alias("shelf"), F.lit(s.key).alias("section_key"), F.lit(s.short_list).alias("short_list"))
            for i, s in enumerate(HOME_SHELVES + [Shelf(MY_LIST, 0, None, lambda seed: [])], start=1)
        ]
    )
    layout = videos.sparkSession.range(1).select(F.explode(keys).alias("s")).select("s.*")
    full = layout.join(per_shelf, ["shelf", "section_key", "short_list"], "left")
    return full.agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "shelf",
                        F.struct(
                            "section_key", "short_list",
                            F.coalesce("video_ids", F.array().cast("array<string>")).alias("video_ids"),
                        ).alias("v"),
                    )
                )
            ),
            lambda x: x["v"],
        ).alias("shelves")
    )


def browse_snapshot(
    videos: DataFrame, regions: list[str], generated_at: dt.datetime, ttl_seconds: int = 3600, seed: str = "home"
) -> DataFrame:
    """The home page per region with its generation time and expiry (``generated_at + ttl``)."""
    page = home_shelves_nested(videos, seed)
    regs = videos.sparkSession.createDataFrame([(r,) for r in regions], "region string")
    return with_scalars(regs, page).select(
        "region",
        F.lit(generated_at).alias("generated_at"),
        F.lit(generated_at + dt.timedelta(seconds=ttl_seconds)).alias("expires_at"),
        "shelves",
    )


def write_browse_snapshot(snapshot: DataFrame, path: str) -> None:
    """Store the page per region, one folder per region, overwriting only the regions written."""
    (
        snapshot.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("region")
        .parquet(path)
    )


def mark_browse_stale(spark, path: str, at: dt.datetime, regions: list[str] | None = None) -> None:
    """Record that stored pages (all regions, or ``regions``) are stale from ``at`` on.

    Markers are appended under ``<path>/_stale``; the stored pages are not
    rewritten, and writing a page again (a later ``generated_at``) makes it
    valid again.
    """
    rows = [(r, at) for r in regions] if regions else [("*", at)]
    marks = spark.createDataFrame(rows, "region string, stale_at timestamp_ntz")
    marks.write.mode("append").parquet(f"{path.rstrip('/')}/_stale")


def read_browse_snapshot(spark, path: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stored pages; with ``as_of``, only those neither expired nor marked stale after they were generated."""
    schema = (
        "generated_at timestamp_ntz, expires_at timestamp_ntz, "
        "shelves array<struct<section_key:string,short_list:boolean,video_ids:array<string>>>, region string"
    )
    df = spark.read.schema(schema).parquet(path).select("region", "generated_at", "expires_at", "shelves")
    if as_of is None:
        return df
    df = df.filter(F.col("expires_at") > F.lit(as_of))
    marks = read_or_none(spark, f"{path.rstrip('/')}/_stale", "region string, stale_at timestamp_ntz")
    if marks is None:
        return df
    marks = marks.filter(F.col("stale_at") <= F.lit(as_of))
    everywhere = marks.filter(F.col("region") == "*").agg(F.max("stale_at").alias("_all"))
    per_region = marks.filter(F.col("region") != "*").groupBy("region").agg(F.max("stale_at").alias("_one"))
    j = with_scalars(df.join(per_region, "region", "left"), everywhere)
    stale_at = F.greatest(F.col("_one"), F.col("_all"))
    return j.filter(stale_at.isNull() | (stale_at < F.col("generated_at"))).select(
        "region", "generated_at", "expires_at", "shelves"
    )


# Regions for which a home page is stored.
HOME_REGIONS = ["KH", "TH", "VN", "US", "FR"]


def refresh_browse_snapshot(videos: DataFrame, path: str, as_of: dt.datetime, regions: list[str] | None = None) -> list[str]:
    """Rewrite the stored home pages that are missing, expired or stale at ``as_of``; valid ones are left alone.

    Covers ``regions`` (all of :data:`HOME_REGIONS` unless given) and every region
    that has a page already. Returns the regions rewritten.
    """
    spark = videos.sparkSession
    wanted, valid = set(regions or HOME_REGIONS), set()
    if read_or_none(spark, path) is not None:
        wanted |= {r.region for r in read_browse_snapshot(spark, path).select("region").collect()}
        valid = {r.region for r in read_browse_snapshot(spark, path, as_of).select("region").collect()}
    stale = sorted(wanted - valid)
    if stale:
        # A page is newer than the mark that made the one before stale.
        write_browse_snapshot(browse_snapshot(videos, stale, as_of + dt.timedelta(microseconds=1)), path)
    return stale


def shelf_latest(videos: DataFrame, n: int = 18) -> DataFrame:
    """The eighteen newest published videos; also the answer for an unknown shelf name."""
    return top_k(published(videos).select("id", "title", "created_at"), newest_first(), n).select(
        "position", "id", "title", "created_at"
    )


def _paged(df: DataFrame, order: list[Column], page: int, limit: int, columns: list[str]) -> DataFrame:
    offset = (max(page, 1) - 1) * limit
    rows = top_k(df, order, limit, offset)
    counts = df.agg(F.count(F.lit(1)).alias("total_count")).withColumn(
        "total_pages", F.ceil(F.col("total_count") / F.lit(limit)).cast("bigint")
    )
    return with_scalars(rows, counts).select("position", *columns, "total_count", "total_pages")


def list_published(videos: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the public listing, newest first, with total and page counts."""
    df = published(videos).select("id", "title", "category", "created_at")
    return _paged(df, newest_first(), page, limit, ["id", "title", "category", "created_at"])


def list_by_category(videos: DataFrame, category: str, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the public listing for one exactly matched category."""
    df = published(videos).filter(F.col("category") == category).select("id", "title", "created_at")
    return _paged(df, newest_first(), page, limit, ["id", "title", "created_at"])


SEARCH_COLUMNS = ["title", "title_km", "description", "tags"]


def search_videos(videos: DataFrame, q: str, page: int = 1, limit: int = 20) -> DataFrame:
    """Published videos whose title, Khmer title, description or raw tags contain ``q`` (A–Z folded).

    Most viewed first, then newest. An empty query is an error.
    """
    if not q:
        raise ValueError("search text must not be empty")
    df = published(videos).filter(any_like_ascii(SEARCH_COLUMNS, q)).select("id", "title", "views", "created_at")
    out = _paged(df, [F.col("views").desc_nulls_last(), F.col("created_at").desc_nulls_last()], page, limit,
                 ["id", "title", "views", "created_at"])
    return out.drop("total_pages")


# Category browse pages in menu order: page slug, the category it shows, and its three shelf sizes.
CATEGORY_PAGES = [
    ("politics", "politics", (18, 18, 18)),
    ("world", "world", (18, 18, 18)),
    ("music", "music", (18, 18, 18)),
    ("cars-motos", "cars_motos", (18, 18, 18)),
    ("sports", "sports", (18, 18, 18)),
    ("travel", "travel", (18, 18, 18)),
    ("made-in-cambodia", "made_in_cambodia", (18, 18, 18)),
    ("latest", "latest", (18, 18, 18)),
    ("events", "events", (6, 18, 6)),
    ("kids", "education", (18, 18, 18)),
]
# Legacy page names that show another page.
CATEGORY_ALIASES = {"tv_shows": "latest", "movies": "made-in-cambodia"}


def category_page_slug(name: str) -> str:
    """The page a requested name shows: aliases resolved, ``kids/...`` to ``kids``."""
    if name.startswith("kids/"):
        return "kids"
    return CATEGORY_ALIASES.get(name, name)


def browse_category(videos: DataFrame) -> DataFrame:
    """The ten category pages, three shelves each.

    A page shows its category's three largest subcategories (most published
    videos, ties by name); each shelf lists that subcategory's newest
    published videos up to the shelf size. Videos without a subcategory stand
    on no shelf. The kids page is the education
    category restricted to age rating ``all``. One row per
    (page, shelf, position).
    """
    spark = videos.sparkSession
    pages = spark.createDataFrame(
        [(i, slug, cat, list(sizes)) for i, (slug, cat, sizes) in enumerate(CATEGORY_PAGES, start=1)],
        "page_position long, page string, category string, sizes array<long>",
    )
    pub = published(videos).filter(
        ((F.col("category") != "education") | (F.col("age_rating") == "all")) & F.col("subcategory").isNotNull()
    ).select("id", "category", "subcategory", "created_at")
    cand = pub.join(F.broadcast(pages), "category")
    sub_counts = cand.groupBy("page_position", "subcategory").agg(F.count(F.lit(1)).alias("n"))
    w_sub = Window.partitionBy("page_position").orderBy(F.col("n").desc(), F.col("subcategory").asc_nulls_last())
    top_subs = sub_counts.withColumn("shelf", F.row_number().over(w_sub)).filter(F.col("shelf") <= 3)
    shelves = cand.join(F.broadcast(top_subs.select("page_position", "subcategory", "shelf")), ["page_position", "subcategory"])
    shelves = shelves.withColumn("size", F.element_at("sizes", F.col("shelf").cast("int")))
    w = Window.partitionBy("page_position", "shelf").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
    return (
        shelves.withColumn("position", F.row_number().over(w))
        .filter((F.col("position") <= max(max(s) for _, _, s in CATEGORY_PAGES)) & (F.col("position") <= F.col("size")))
        .select(
            "page_position", "page", F.col("shelf").cast("bigint"), "subcategory",
            F.col("position").cast("bigint"), F.col("id").alias("video_id"),
        )
    )
