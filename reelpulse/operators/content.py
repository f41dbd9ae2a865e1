"""Content analytics: catalog KPIs, daily trends, per-video splits, leaderboards.

Scale notes
-----------
* Daily counters are filtered on ``date`` first; the predicate reaches the
  Parquet scan (and prunes partitions when the table is partitioned by date).
* Leaderboards take the top-k *before* joining anything: each metric is a
  ``TakeOrderedAndProject`` that keeps ``k`` rows per task, and only the
  resulting handful of ids meet the daily counters, through a broadcast of
  at most ``4·k`` rows.
* Every mean is computed as an exact decimal sum over a count, so results do
  not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.core import engagement_rate, round_ratio
from reelpulse.functions.periods import period_dates
from reelpulse.operators.common import with_scalars

PUBLISHED = "published"


def _published(videos: DataFrame) -> DataFrame:
    return videos.filter(F.col("status") == PUBLISHED)


def _mean(col: str) -> F.Column:
    """Unweighted mean of the non-null values of a decimal column, as an exact-then-rounded double."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def _in_period(analytics: DataFrame, as_of: dt.datetime, period: str) -> DataFrame:
    start, end = period_dates(period, as_of)
    return analytics.filter(F.col("date").between(F.lit(start), F.lit(end)))


def _z(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- headline rows


def dashboard_stats(
    videos: DataFrame, users: DataFrame, live_events: DataFrame, analytics: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Catalog size, lifetime views, accounts, open live events, views today and since a week ago."""
    today = as_of.date()
    week = today - dt.timedelta(days=7)
    v = videos.agg(F.count(F.lit(1)).alias("total_videos"), _z(F.sum("views")).alias("total_views"))
    u = users.agg(F.count(F.lit(1)).alias("total_users"))
    e = live_events.agg(F.count_if(F.col("status").isin("upcoming", "live")).alias("active_events"))
    a = analytics.filter(F.col("date") >= F.lit(week)).agg(
        _z(F.sum(F.when(F.col("date") == F.lit(today), F.col("views")))).alias("views_today"),
        _z(F.sum("views")).alias("weekly_views"),
    )
    return with_scalars(v, u, e, a)


def catalog_overview(videos: DataFrame, users: DataFrame) -> DataFrame:
    """Lifetime catalog totals over every status, account count and overall engagement rate."""
    v = videos.agg(
        F.count(F.lit(1)).alias("total_videos"),
        F.count_if(F.col("status") == PUBLISHED).alias("published_videos"),
        _z(F.sum("views")).alias("total_views"),
        _z(F.sum("likes")).alias("total_likes"),
        _z(F.sum("shares")).alias("total_shares"),
        _z(F.sum("comments_count")).alias("total_comments"),
    )
    u = users.agg(F.count(F.lit(1)).alias("total_users"))
    return with_scalars(v, u).withColumn(
        "engagement_rate",
        F.coalesce(engagement_rate("total_likes", "total_shares", "total_views"), F.lit(0.0)),
    )


def legacy_overview(videos: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct videos, published videos, accounts and lifetime views counted once per video.

    The views sum is null and the counts 0 when either table is empty.
    """
    v = videos.agg(
        F.countDistinct("id").alias("nv"),
        F.countDistinct(F.when(F.col("status") == PUBLISHED, F.col("id"))).alias("np"),
        F.sum("views").alias("sv"),
        F.count(F.lit(1)).alias("rows_v"),
    )
    u = users.agg(F.countDistinct("id").alias("nu"), F.count(F.lit(1)).alias("rows_u"))
    both = (F.col("rows_v") > 0) & (F.col("rows_u") > 0)
    return with_scalars(v, u).select(
        F.when(both, F.col("nv")).otherwise(0).cast("bigint").alias("total_videos"),
        F.when(both, F.col("np")).otherwise(0).cast("bigint").alias("published_videos"),
        F.when(both, F.col("nu")).otherwise(0).cast("bigint").alias("total_users"),
        F.when(both, F.col("sv")).cast("bigint").alias("total_views"),
    )


def period_metrics(analytics: DataFrame, as_of: dt.datetime, period: str = "7d") -> DataFrame:
    """Summed views, unique viewers and watch time, and mean completion in the period (0 if none)."""
    return _in_period(analytics, as_of, period).agg(
        _z(F.sum("views")).alias("views"),
        _z(F.sum("unique_viewers")).alias("unique_viewers"),
        _z(F.sum("watch_time")).alias("watch_time"),
        F.coalesce(_mean("completion_rate"), F.lit(0.0)).alias("avg_completion"),
    )


def views_trend(analytics: DataFrame, as_of: dt.datetime, period: str = "7d") -> DataFrame:
    """Views and unique viewers per date in the period; empty days are absent."""
    return _in_period(analytics, as_of, period).groupBy("date").agg(
        F.sum("views").alias("views"), F.sum("unique_viewers").alias("unique_viewers")
    )


def engagement_trend(analytics: DataFrame, as_of: dt.datetime, period: str = "30d") -> DataFrame:
    """Likes, shares, views and engagement rate of the sums per date in the period."""
    return (
        _in_period(analytics, as_of, period)
        .groupBy("date")
        .agg(F.sum("likes").alias("likes"), F.sum("shares").alias("shares"), F.sum("views").alias("views"))
        .withColumn("engagement_rate", engagement_rate("likes", "shares", "views"))
    )


# ---------------------------------------------------------------- per video


def video_daily_series(analytics: DataFrame, as_of: dt.datetime, period: str = "30d") -> DataFrame:
    """Per video and date in the period: views, unique viewers, watch time and mean completion."""
    return _in_period(analytics, as_of, period).groupBy("video_id", "date").agg(
        F.sum("views").alias("views"),
        F.sum("unique_viewers").alias("unique_viewers"),
        F.sum("watch_time").alias("watch_time"),
        _mean("completion_rate").alias("avg_completion"),
    )


def video_geo_distribution(analytics: DataFrame, as_of: dt.datetime, period: str = "30d") -> DataFrame:
    """Per video and region as stored (null is a group): views and unique viewers in the period."""
    return _in_period(analytics, as_of, period).groupBy("video_id", "region").agg(
        F.sum("views").alias("views"), F.sum("unique_viewers").alias("unique_viewers")
    )


def video_device_breakdown(analytics: DataFrame, as_of: dt.datetime, period: str = "30d") -> DataFrame:
    """Per video and device type as stored (null is a group): views and unique viewers in the period."""
    return _in_period(analytics, as_of, period).groupBy("video_id", "device_type").agg(
        F.sum("views").alias("views"), F.sum("unique_viewers").alias("unique_viewers")
    )


FUNNEL_BANDS = ["90-100%", "75-90%", "50-75%", "25-50%", "0-25%"]


def completion_band(completion) -> F.Column:
    """Completion band with inclusive lower bounds; null falls in ``0-25%``."""
    c = F.col(completion) if isinstance(completion, str) else completion
    return (
        F.when(c >= 90, F.lit("90-100%"))
        .when(c >= 75, F.lit("75-90%"))
        .when(c >= 50, F.lit("50-75%"))
        .when(c >= 25, F.lit("25-50%"))
        .otherwise(F.lit("0-25%"))
    )


def completion_funnel(history: DataFrame) -> DataFrame:
    """All-time history rows per video and completion band; empty bands are absent."""
    return history.groupBy("video_id", completion_band("completion_percentage").alias("band")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------- categories


def category_engagement(videos: DataFrame) -> DataFrame:
    """Published videos per category as stored: lifetime views, likes, shares and engagement rate."""
    return (
        _published(videos)
        .groupBy("category")
        .agg(_z(F.sum("views")).alias("views"), _z(F.sum("likes")).alias("likes"), _z(F.sum("shares")).alias("shares"))
        .withColumn("engagement_rate", engagement_rate("likes", "shares", "views"))
    )


def category_performance(videos: DataFrame) -> DataFrame:
    """Published videos per category: count, total and mean views, likes, shares, engagement rate."""
    return (
        _published(videos)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("video_count"),
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("shares").alias("total_shares"),
            F.try_divide(F.sum("views").cast("double"), F.count("views").cast("double")).alias("avg_views"),
        )
        .withColumn("engagement_rate", engagement_rate("total_likes", "total_shares", "total_views"))
    )


def category_breakdown(videos: DataFrame) -> DataFrame:
    """Legacy per-category summary of published videos: count and total views."""
    return _published(videos).groupBy("category").agg(
        F.count(F.lit(1)).alias("video_count"), F.sum("views").alias("total_views")
    )


# ---------------------------------------------------------------- leaderboards

TOP_METRICS = {
    "views": lambda: F.col("views"),
    "likes": lambda: F.col("likes"),
    "shares": lambda: F.col("shares"),
    "engagement": lambda: F.col("likes") + F.col("shares"),
}

TOP_COLUMNS = [
    "id", "title", "title_km", "thumbnail_url", "category", "views", "likes", "shares",
    "comments_count", "published_at", "duration",
]


def _completion_of(ids: DataFrame, analytics: DataFrame) -> DataFrame:
    """Per id in the small ``ids`` set: exact sum and count of non-null completion over all daily rows."""
    return (
        analytics.select("video_id", "completion_rate")
        .join(F.broadcast(ids.select(F.col("id").alias("video_id")).distinct()), "video_id", "left_semi")
        .groupBy("video_id")
        .agg(F.sum("completion_rate").alias("_cs"), F.count("completion_rate").alias("_cn"))
    )


def top_videos(videos: DataFrame, analytics: DataFrame, limit: int = 10) -> DataFrame:
    """Top published videos by views, likes, shares and likes + shares, limit-first.

    Each row has the engagement rate and the all-time mean completion of the
    video's daily counters (0 if none).
    """
    pub = _published(videos).select(*TOP_COLUMNS)
    parts = []
    for name, metric in TOP_METRICS.items():
        top = pub.withColumn("_m", metric()).orderBy(F.col("_m").desc_nulls_last(), F.col("id").asc()).limit(limit)
        parts.append(
            top.withColumn(
                "position", F.row_number().over(Window.orderBy(F.col("_m").desc_nulls_last(), F.col("id").asc()))
            ).withColumn("metric", F.lit(name)).drop("_m")
        )
    leaders = parts[0]
    for p in parts[1:]:
        leaders = leaders.unionByName(p)
    comp = _completion_of(leaders, analytics)
    j = leaders.join(comp, leaders.id == comp.video_id, "left")
    return j.select(
        "metric", F.col("position").cast("bigint"), *TOP_COLUMNS,
        engagement_rate("likes", "shares", "views").alias("engagement_rate"),
        F.coalesce(F.try_divide(F.col("_cs").cast("double"), F.col("_cn").cast("double")), F.lit(0.0)).alias(
            "avg_completion"
        ),
    )


def recent_top_videos(videos: DataFrame, analytics: DataFrame, as_of: dt.datetime, days: int = 7, limit: int = 10) -> DataFrame:
    """The most viewed videos published since ``as_of − days`` (exact time), with mean completion (2 dp)."""
    since = as_of - dt.timedelta(days=days)
    order = [F.col("views").desc_nulls_last(), F.col("id").asc()]
    top = (
        _published(videos).filter(F.col("published_at") >= F.lit(since))
        .select("id", "title", "views", "likes", "published_at")
        .orderBy(*order).limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )
    comp = _completion_of(top, analytics)
    j = top.join(comp, top.id == comp.video_id, "left")
    return j.select(
        F.col("position").cast("bigint"), "id", "title", "views", "likes", "published_at",
        round_ratio((F.col("_cs") * 100).cast("decimal(38,0)"), F.col("_cn") * 100, 2).alias("avg_completion"),
    )


# ---------------------------------------------------------------- nested per-video record


def _ranked_list(df: DataFrame, order: list, fields: list[str], name: str) -> DataFrame:
    """Per video, ``fields`` as a list in ``order``; ranking runs on already-aggregated rows."""
    w = Window.partitionBy("video_id").orderBy(*order)
    ranked = df.withColumn("_pos", F.row_number().over(w))
    return ranked.groupBy("video_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.struct(*fields).alias("_v")))),
            lambda x: x["_v"],
        ).alias(name)
    )


def video_report(
    videos: DataFrame, analytics: DataFrame, history: DataFrame, as_of: dt.datetime, period: str = "30d"
) -> DataFrame:
    """One nested record per catalog video: daily series, region and device splits, completion funnel.

    Lists are built from per-video aggregates (at most one row per day,
    region, device or band), so their length is bounded whatever the video's
    traffic; a missing part is an empty list.
    """
    daily = _ranked_list(
        video_daily_series(analytics, as_of, period), [F.col("date").asc()],
        ["date", "views", "unique_viewers", "watch_time", "avg_completion"], "daily",
    )
    geo = _ranked_list(
        video_geo_distribution(analytics, as_of, period),
        [F.col("views").desc(), F.col("region").asc_nulls_first()], ["region", "views", "unique_viewers"], "geo",
    )
    dev = _ranked_list(
        video_device_breakdown(analytics, as_of, period),
        [F.col("views").desc(), F.col("device_type").asc_nulls_first()],
        ["device_type", "views", "unique_viewers"], "devices",
    )
    band_order = F.array_position(F.array(*[F.lit(b) for b in FUNNEL_BANDS]), F.col("band"))
    funnel = _ranked_list(completion_funnel(history), [band_order], ["band", "rows"], "funnel")
    v = videos.select(F.col("id").alias("video_id"), "title", "category", "status", "views")
    j = v.join(daily, "video_id", "left").join(geo, "video_id", "left").join(dev, "video_id", "left").join(
        funnel, "video_id", "left"
    )

    def empty(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.array().cast(j.schema[c].dataType)).alias(c)

    return j.select("video_id", "title", "category", "status", "views", empty("daily"), empty("geo"), empty("devices"), empty("funnel"))


# ---------------------------------------------------------------- lookups


def lookup_videos(videos: DataFrame, ids: DataFrame) -> DataFrame:
    """Published catalog rows for a batch of ids (column ``id``); unknown and unpublished ids give no row."""
    keys = ids.select("id").filter(F.col("id").isNotNull()).distinct()
    return _published(videos).join(keys, "id", "left_semi").select(
        "id", "title", "category", "status", "views", "published_at"
    )


def lookup_admins(admins: DataFrame, ids: DataFrame) -> DataFrame:
    """Staff ``id, email, name, role, is_active`` for a batch of ids; never the password hash."""
    keys = ids.select("id").filter(F.col("id").isNotNull()).distinct()
    return admins.join(keys, "id", "left_semi").select("id", "email", "name", "role", "is_active")


def admin_video_list(
    videos: DataFrame,
    admins: DataFrame,
    category: str | None = None,
    status: str | None = None,
    featured: bool | None = None,
    page: int = 1,
    limit: int = 20,
) -> DataFrame:
    """The staff catalog list: any status, optional equality filters, newest first, one page, uploader name."""
    cond = F.lit(True)
    if category is not None:
        cond = cond & (F.col("category") == category)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if featured is not None:
        cond = cond & (F.col("featured") == F.lit(featured))
    matching = videos.filter(cond)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    offset = (max(page, 1) - 1) * limit
    ranked = matching.select("id", "title", "category", "status", "featured", "created_at", "uploaded_by").orderBy(*order)
    rows = ranked.offset(offset).limit(limit) if offset else ranked.limit(limit)
    rows = rows.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
    names = admins.select(F.col("id").alias("uploaded_by"), F.col("name").alias("uploaded_by_name"))
    counts = matching.agg(F.count(F.lit(1)).alias("total_count")).withColumn(
        "total_pages", F.ceil(F.col("total_count") / F.lit(limit)).cast("bigint")
    )
    # The page holds at most ``limit`` rows, so it is the side that is broadcast.
    return with_scalars(names.join(F.broadcast(rows), "uploaded_by", "right"), counts).select(
        F.col("position").cast("bigint"), "id", "title", "category", "status", "featured", "created_at",
        "uploaded_by_name", "total_count", "total_pages",
    )

