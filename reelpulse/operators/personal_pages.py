"""The personal part of the home page: titles to continue, suggestions and the saved list of every viewer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.catalog import published, section_shelf
from reelpulse.operators.common import number_within_groups, with_scalars

FINISHED = 90  # percent from which a title no longer needs to be continued


def _items(section: str, rows: DataFrame) -> DataFrame:
    """The common columns of all shelves; ``rows`` may lack ``progress``."""
    progress = F.col("progress") if "progress" in rows.columns else F.lit(None)
    return rows.select(
        "profile_id", F.lit(section).alias("section_key"), F.col("position").cast("bigint"),
        F.col("item_ref").cast("string"), "title", progress.cast("decimal(5,2)").alias("progress"),
    )


def keep_watching(viewers: DataFrame, history: DataFrame, videos: DataFrame, k: int = 18) -> DataFrame:
    """The ``k`` published videos that a profile watched last and has not finished; of several rows for one video the latest counts."""
    # Dealt out by video, the history meets the titles without moving again.
    latest = history.repartition("video_id").groupBy("profile_id", "video_id").agg(
        F.max(F.struct("last_watched", "id", F.col("completion_percentage").alias("progress"))).alias("h")
    ).select("profile_id", "video_id", "h.last_watched", "h.progress")
    titles = published(videos).select(F.col("id").alias("video_id"), "title")
    open_titles = latest.where(F.col("progress").isNull() | (F.col("progress") < FINISHED)).join(titles, "video_id").join(viewers, "profile_id")
    order = Window.partitionBy("profile_id").orderBy(F.col("last_watched").desc(), "video_id")
    return open_titles.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).withColumnRenamed("video_id", "item_ref")


def you_may_like(viewers: DataFrame, history: DataFrame, videos: DataFrame, recommended: DataFrame) -> DataFrame:
    """A profile's recommended videos; a profile without any gets the public shelf, without what it has watched."""
    titles = videos.select(F.col("id").alias("video_id"), "title")
    own = recommended.join(viewers, "profile_id", "left_semi").join(titles, "video_id").select(
        "profile_id", F.col("rank").alias("position"), F.col("video_id").alias("item_ref"), "title"
    )
    # The public shelf is at most 18 videos, so every profile can carry it as one list.
    public = section_shelf(videos, "you_may_like").join(titles.withColumnRenamed("video_id", "id"), "id")
    shelf = public.agg(F.sort_array(F.collect_list(F.struct("position", F.col("id").alias("video_id"), "title"))).alias("shelf"))
    others = with_scalars(viewers.join(recommended.where("rank = 1").select("profile_id"), "profile_id", "left_anti"), shelf)
    seen = history.join(F.broadcast(public.select(F.col("id").alias("video_id"))), "video_id", "left_semi").groupBy("profile_id").agg(
        F.collect_set("video_id").alias("seen")
    )
    unseen = F.filter("shelf", lambda v: ~F.array_contains(F.coalesce("seen", F.array().cast("array<string>")), v.video_id))
    general = others.join(seen, "profile_id", "left").select("profile_id", F.posexplode(unseen).alias("before", "v")).select(
        "profile_id", (F.col("before") + 1).alias("position"), F.col("v.video_id").alias("item_ref"), "v.title"
    )
    return own.unionByName(general)


def my_list(viewers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """All saved titles of a profile, newest first; ties by id."""
    saved = watchlist.join(viewers, "profile_id", "left_semi").select("profile_id", "id", "added_at", F.col("movie_id").alias("item_ref"), "title")
    return number_within_groups(saved, ["profile_id"], [F.col("added_at").desc(), F.col("id").asc()])


def personal_home_pages(profiles: DataFrame, history: DataFrame, videos: DataFrame, watchlist: DataFrame, recommended: DataFrame) -> DataFrame:
    """One row per item of the three personal shelves of every viewer profile; placeholders have none, an empty shelf has no rows.

    ``recommended`` holds the ranked suggestions of each profile. ``item_ref``
    is a video's id, or the catalog number of a saved title as text.
    """
    viewers = profiles.where("is_profile").select(F.col("id").alias("profile_id")).distinct()
    return (
        _items("keep_watching", keep_watching(viewers, history, videos))
        .unionByName(_items("you_may_like", you_may_like(viewers, history, videos, recommended)))
        .unionByName(_items("my_list", my_list(viewers, watchlist)))
    )
