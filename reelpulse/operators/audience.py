"""Audience analytics: per-account reports, watch time, growth and activity.

Every operator answers for all accounts at once. Inputs are DataFrames with
the store's schemas; outputs follow the report shapes documented on each
function.

Scale notes
-----------
* Child tables are aggregated to account grain *before* they are joined to
  ``users`` (never a join of raw children), so no sum is inflated and each
  input is shuffled once on ``user_id``; the aggregates come out hash
  partitioned on ``user_id`` and the joins reuse that partitioning.
* The catalog join (history → videos) carries no broadcast hint: adaptive
  execution broadcasts the catalog only when its measured size is under the
  session's threshold and otherwise uses a sort-merge join whose skewed
  partitions (one very popular video) it splits.
* Watch time is summed exactly in DECIMAL(38,0) units of 1/10,000 s, so the
  totals do not depend on partitioning or summation order.
* Top-n per account filters ``row_number() <= n`` directly, which Spark
  plans as a partial per-partition group limit before the shuffle; a hot
  account therefore ships at most ``n`` rows per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.core import (
    UNITS_PER_HOUR,
    UNITS_PER_SECOND,
    churn_risk,
    days_elapsed,
    like_ascii,
    normalize_email,
    registration_method,
    round_ratio,
    round_ratio_long,
    units_to_seconds,
    user_segment,
    watch_units,
)
from reelpulse.functions.periods import in_dates, period_dates
from reelpulse.operators.common import with_scalars

# ---------------------------------------------------------------- shared inputs


def history_units(history: DataFrame, videos: DataFrame, how: str = "left") -> DataFrame:
    """History rows with the video's category and duration and exact watch ``units``.

    ``how='left'`` keeps rows whose video is missing (their units are null);
    ``how='inner'`` drops them.
    """
    v = videos.select(F.col("id").alias("_vid"), "category", "duration")
    h = history.select(
        F.col("id").alias("history_id"), "user_id", "profile_id", "video_id",
        "watch_position", "completion_percentage", "last_watched",
    )
    j = h.join(v, h.video_id == v._vid, how).drop("_vid")
    return j.withColumn("units", watch_units("completion_percentage", "duration"))


def watch_facts(history: DataFrame, videos: DataFrame) -> DataFrame:
    """History joined to the catalog, one row per history row whose video exists.

    ``watch_seconds`` is ``completion_percentage × duration / 100`` exactly,
    null when either is null. The shared input of every watch-time figure.
    """
    j = history_units(history, videos, "inner")
    return j.select(
        "history_id", "user_id", "profile_id", "video_id", "category", "duration",
        "completion_percentage", "last_watched", units_to_seconds("units").alias("watch_seconds"),
    )


def _profile_counts(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles_count"))


def _watchlist_counts(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Saved titles per account, through the profiles that exist.

    The watchlist is pre-aggregated per profile before it meets ``profiles``.
    """
    per_profile = watchlist.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n"))
    p = profiles.select(F.col("id").alias("profile_id"), "user_id")
    return per_profile.join(p, "profile_id").groupBy("user_id").agg(F.sum("n").alias("watchlist_count"))


def _history_per_user(history: DataFrame, videos: DataFrame) -> DataFrame:
    h = history_units(history, videos, "left")
    return h.groupBy("user_id").agg(
        F.countDistinct("video_id").alias("videos_watched"),
        F.sum("units").alias("units"),
        F.count("units").alias("units_rows"),
        F.count(F.lit(1)).alias("history_rows"),
        F.max("last_watched").alias("last_active"),
    )


def _comment_counts(comments: DataFrame) -> DataFrame:
    return comments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments_count"), F.sum("likes").alias("comment_likes")
    )


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- per-account report


def user_metrics(
    users: DataFrame,
    profiles: DataFrame,
    watchlist: DataFrame,
    history: DataFrame,
    videos: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Per account: activity, engagement score, churn risk, health and segment.

    * ``total_watch_hours``: exact watch seconds / 3600, half up to 2 dp.
    * ``engagement_score``: half up of ``min(100, 4·hours + 0.6·videos +
      4·profiles + 0.5·saved titles)``, computed on exact integers.
    * ``churn_risk``: from the latest ``last_watched`` against ``as_of``.
    * ``segment``: first of power_user, regular, casual, inactive, new.
    """
    hist = _history_per_user(history, videos)
    prof = _profile_counts(profiles)
    wl = _watchlist_counts(profiles, watchlist)
    u = users.select(F.col("id").alias("user_id"), "email", "display_name", "created_at", "avatar_url")
    j = u.join(prof, "user_id", "left").join(wl, "user_id", "left").join(hist, "user_id", "left")
    units = F.coalesce(F.col("units"), F.lit(0).cast("decimal(38,0)"))
    p, v, w = _zero("profiles_count"), _zero("videos_watched"), _zero("watchlist_count")
    # 4·units/36e6 + 0.6·v + 4·p + 0.5·w over the common denominator 36e6.
    numerator = (
        F.lit(4) * units
        + F.lit(21_600_000) * v.cast("decimal(38,0)")
        + F.lit(144_000_000) * p.cast("decimal(38,0)")
        + F.lit(18_000_000) * w.cast("decimal(38,0)")
    )
    score = F.least(F.lit(100).cast("bigint"), round_ratio_long(numerator, F.lit(UNITS_PER_HOUR)))
    out = j.select(
        "user_id", "email", "display_name", "created_at",
        p.alias("profiles_count"),
        v.alias("videos_watched"),
        round_ratio(units, F.lit(UNITS_PER_HOUR), 2).alias("total_watch_hours"),
        F.lit(0).cast("bigint").alias("comments_count"),
        w.alias("watchlist_count"),
        "last_active",
        score.alias("engagement_score"),
        churn_risk("last_active", as_of).alias("churn_risk"),
        (F.col("display_name").isNull() | F.col("avatar_url").isNull() | (p == 0) | (v == 0)).alias("has_issues"),
        days_elapsed("created_at", as_of).alias("days_since_signup"),
    )
    return out.withColumn("segment", user_segment("engagement_score", "churn_risk"))


USER_SORT_COLUMNS = ("created_at", "email", "last_active", "total_watch_hours", "engagement_score")


def list_users_page(
    metrics: DataFrame, sort_by: str = "created_at", order: str = "desc", page: int = 1, limit: int = 20
) -> DataFrame:
    """One sorted page of ``user_metrics`` rows with the total match and page counts.

    Sort columns are allow-listed (anything else means ``created_at``); nulls
    count as the smallest value; ties end with ``user_id`` ascending. The page
    is a top-k with offset, so only ``page·limit`` rows per task are kept.
    """
    col = sort_by if sort_by in USER_SORT_COLUMNS else "created_at"
    key = F.col(col).desc_nulls_last() if order.lower() == "desc" else F.col(col).asc_nulls_first()
    offset = (max(page, 1) - 1) * limit
    ranked = metrics.orderBy(key, F.col("user_id").asc())
    rows = ranked.offset(offset).limit(limit) if offset else ranked.limit(limit)
    w = Window.orderBy(key, F.col("user_id").asc())
    page_df = rows.withColumn("position", F.row_number().over(w) + F.lit(offset))
    counts = metrics.agg(F.count(F.lit(1)).alias("total_count")).withColumn(
        "total_pages", F.ceil(F.col("total_count") / F.lit(limit)).cast("bigint")
    )
    return with_scalars(page_df, counts).select(
        F.col("position").cast("bigint"), "user_id", "email", "created_at", "total_watch_hours",
        "engagement_score", "segment", "total_count", "total_pages",
    )


def user_segment_summary(metrics: DataFrame) -> DataFrame:
    """Counts by score band, churn and health over ``user_metrics``; bands overlap the segment on purpose."""
    s = F.col("engagement_score")
    return metrics.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s >= 61).alias("power"),
        F.count_if(s.between(31, 60)).alias("regular"),
        F.count_if(s <= 30).alias("casual"),
        F.count_if(F.col("churn_risk") == "high").alias("inactive"),
        F.count_if(F.col("has_issues")).alias("with_issues"),
    )


def filter_users(
    users: DataFrame,
    search: str = "",
    provider: str = "all",
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Accounts matching every given condition.

    ``search`` is a LIKE-style substring over email, phone and name that folds
    A–Z only; ``provider`` ``email``/``phone`` means that field is set and no
    OAuth provider; ``all`` means no condition; any other value is equality.
    Dates bound the calendar date of ``created_at`` inclusively.
    """
    cond = F.lit(True)
    if search:
        cond = cond & (
            F.coalesce(like_ascii("email", search), F.lit(False))
            | F.coalesce(like_ascii("phone_number", search), F.lit(False))
            | F.coalesce(like_ascii("display_name", search), F.lit(False))
        )
    if provider == "email":
        cond = cond & F.col("email").isNotNull() & F.col("oauth_provider").isNull()
    elif provider == "phone":
        cond = cond & F.col("phone_number").isNotNull() & F.col("oauth_provider").isNull()
    elif provider and provider != "all":
        cond = cond & (F.col("oauth_provider") == provider)
    if date_from is not None:
        cond = cond & (F.col("created_at") >= F.lit(dt.datetime.combine(date_from, dt.time())))
    if date_to is not None:
        cond = cond & (F.col("created_at") < F.lit(dt.datetime.combine(date_to + dt.timedelta(days=1), dt.time())))
    return users.filter(cond).select(
        F.col("id").alias("user_id"), "email", "phone_number", "display_name", "oauth_provider", "created_at"
    )


def user_detail_stats(
    users: DataFrame,
    profiles: DataFrame,
    watchlist: DataFrame,
    history: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
) -> DataFrame:
    """Per account detail figures and the detail engagement score.

    ``engagement_score`` is half up of ``min(100, 3·hours + 0.5·videos +
    2·comments + 3·profiles + 0.5·saved titles)`` with unrounded hours.
    """
    return _detail_from_parts(
        users, _profile_counts(profiles), _watchlist_counts(profiles, watchlist), _history_per_user(history, videos),
        _comment_counts(comments),
    ).drop("comment_likes")


def _detail_from_parts(
    users: DataFrame, prof: DataFrame, wl: DataFrame, hist: DataFrame, comm: DataFrame
) -> DataFrame:
    j = (
        users.select(F.col("id").alias("user_id"))
        .join(prof, "user_id", "left")
        .join(wl, "user_id", "left")
        .join(hist, "user_id", "left")
        .join(comm, "user_id", "left")
    )
    units = F.coalesce(F.col("units"), F.lit(0).cast("decimal(38,0)"))
    p, v, w, c = _zero("profiles_count"), _zero("videos_watched"), _zero("watchlist_count"), _zero("comments_count")
    n = F.coalesce(F.col("units_rows"), F.lit(0))
    big = "decimal(38,0)"
    numerator = (
        F.lit(3) * units
        + F.lit(18_000_000) * v.cast(big)
        + F.lit(72_000_000) * c.cast(big)
        + F.lit(108_000_000) * p.cast(big)
        + F.lit(18_000_000) * w.cast(big)
    )
    return j.select(
        "user_id",
        v.alias("videos_watched"),
        round_ratio_long(units, F.lit(UNITS_PER_SECOND)).alias("watch_seconds"),
        round_ratio(units, F.lit(UNITS_PER_HOUR), 2).alias("watch_hours"),
        F.coalesce(round_ratio_long(units, F.lit(UNITS_PER_SECOND * 60) * n), F.lit(0).cast("bigint")).alias(
            "avg_minutes"
        ),
        c.alias("comments_count"),
        p.alias("profiles_count"),
        w.alias("watchlist_count"),
        F.least(F.lit(100).cast("bigint"), round_ratio_long(numerator, F.lit(UNITS_PER_HOUR))).alias(
            "engagement_score"
        ),
        _zero("comment_likes").alias("comment_likes"),
    )


def profile_watch_stats(profiles: DataFrame, history: DataFrame, videos: DataFrame) -> DataFrame:
    """Per profile, idle ones and the placeholder included: distinct videos and watch time."""
    h = history_units(history, videos, "left")
    agg = h.groupBy("profile_id").agg(
        F.countDistinct("video_id").alias("videos_watched"), F.sum("units").alias("units")
    )
    p = profiles.select(F.col("id").alias("profile_id"), "user_id", "profile_index", "name", "img")
    units = F.coalesce(F.col("units"), F.lit(0).cast("decimal(38,0)"))
    return p.join(agg, "profile_id", "left").select(
        "profile_id", "user_id", "profile_index", "name", "img",
        _zero("videos_watched").alias("videos_watched"),
        units_to_seconds(units).alias("watch_seconds"),
        round_ratio(units, F.lit(UNITS_PER_HOUR), 2).alias("watch_hours"),
    )


def recent_watch_history(history: DataFrame, videos: DataFrame, n: int = 20) -> DataFrame:
    """Each account's ``n`` latest history rows whose video exists, newest first."""
    v = videos.select(F.col("id").alias("video_id"), "title", "thumbnail_url")
    h = history.select(
        F.col("id").alias("history_id"), "user_id", "video_id", "watch_position",
        "completion_percentage", "last_watched",
    ).join(v, "video_id")
    w = Window.partitionBy("user_id").orderBy(F.col("last_watched").desc(), F.col("history_id").asc())
    return (
        h.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select(
            "user_id", F.col("position").cast("bigint"), "video_id", "title", "thumbnail_url",
            "watch_position", "completion_percentage", "last_watched",
        )
    )


def favorite_categories(history: DataFrame, videos: DataFrame, n: int = 5, totals: DataFrame | None = None) -> DataFrame:
    """Each account's ``n`` most watched categories with their share of all its history rows.

    ``totals`` (``user_id, all_rows``) may be passed in when the caller has
    already counted each account's history rows.
    """
    if totals is None:
        totals = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("all_rows"))
    v = videos.select(F.col("id").alias("video_id"), "category")
    per_cat = (
        history.select("user_id", "video_id").join(v, "video_id")
        .groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("user_id").orderBy(F.col("rows").desc(), F.col("category").asc())
    top = per_cat.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return top.join(totals, "user_id").select(
        "user_id", F.col("position").cast("bigint"), "category", "rows",
        round_ratio(F.lit(100) * F.col("rows"), F.col("all_rows"), 1).alias("percentage"),
    )


def user_comment_stats(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Per account in ``users``: comments written and the likes they received (0 if none)."""
    return users.select(F.col("id").alias("user_id")).join(_comment_counts(comments), "user_id", "left").select(
        "user_id", _zero("comments_count").alias("comments_count"), _zero("comment_likes").alias("comment_likes")
    )


# ---------------------------------------------------------------- watch time


def period_watch_time(history: DataFrame, videos: DataFrame, as_of: dt.datetime, period: str = "30d") -> DataFrame:
    """Total watch hours in the period and mean watch minutes per active account (whole numbers)."""
    start, end = period_dates(period, as_of)
    h = history_units(history.filter(in_dates("last_watched", start, end)), videos, "left")
    agg = h.agg(F.sum("units").alias("units"), F.countDistinct("user_id").alias("users"))
    units = F.coalesce(F.col("units"), F.lit(0).cast("decimal(38,0)"))
    return agg.select(
        F.coalesce(round_ratio_long(units, F.lit(UNITS_PER_HOUR)), F.lit(0).cast("bigint")).alias("total_hours"),
        F.coalesce(
            round_ratio_long(units, F.lit(UNITS_PER_SECOND * 60) * F.col("users")), F.lit(0).cast("bigint")
        ).alias("session_minutes"),
    )


def lifetime_watch_stats(history: DataFrame, videos: DataFrame) -> DataFrame:
    """All-time mean watch minutes per history row and total watch hours (whole numbers)."""
    h = history_units(history, videos, "left")
    agg = h.agg(F.sum("units").alias("units"), F.count("units").alias("n"))
    return agg.select(
        F.coalesce(round_ratio_long(F.col("units"), F.lit(UNITS_PER_SECOND * 60) * F.col("n")), F.lit(0).cast("bigint")).alias(
            "avg_minutes"
        ),
        F.coalesce(round_ratio_long(F.col("units"), F.lit(UNITS_PER_HOUR)), F.lit(0).cast("bigint")).alias("total_hours"),
    )


WATCH_BUCKETS = [("0-1h", 0, 1), ("1-5h", 1, 5), ("5-10h", 5, 10), ("10-20h", 10, 20), ("20+h", 20, None)]


def watch_time_distribution(
    history: DataFrame, videos: DataFrame, as_of: dt.datetime, period: str = "30d"
) -> DataFrame:
    """Accounts active in the period by watch hours; all five buckets always appear."""
    start, end = period_dates(period, as_of)
    h = history_units(history.filter(in_dates("last_watched", start, end)), videos, "left")
    per_user = h.groupBy("user_id").agg(F.coalesce(F.sum("units"), F.lit(0).cast("decimal(38,0)")).alias("units"))
    counts = []
    for name, lo, hi in WATCH_BUCKETS:
        cond = F.col("units") >= F.lit(lo * UNITS_PER_HOUR)
        if hi is not None:
            cond = cond & (F.col("units") < F.lit(hi * UNITS_PER_HOUR))
        counts.append(F.count_if(cond).alias(f"b{len(counts)}"))
    one = per_user.agg(*counts)
    stack = ", ".join(f"'{name}', {i + 1}L, b{i}" for i, (name, _, _) in enumerate(WATCH_BUCKETS))
    return one.selectExpr(f"stack({len(WATCH_BUCKETS)}, {stack}) as (bucket, position, users)").select(
        "bucket", F.col("position").cast("bigint"), F.col("users").cast("bigint")
    )


def platform_engagement_score(
    history: DataFrame, comments: DataFrame, users: DataFrame, as_of: dt.datetime, period: str = "30d"
) -> DataFrame:
    """One platform score from completion, the commenting share of actives and the active share of accounts.

    ``min(100, half-up(0.5·avg_completion + 30·commenters/max(1, active) +
    20·active/max(1, users)))``, evaluated exactly over one common denominator.
    """
    start, end = period_dates(period, as_of)
    h = history.filter(in_dates("last_watched", start, end)).select("user_id", "completion_percentage")
    comp = h.agg(
        F.sum("completion_percentage").alias("comp_sum"), F.count("completion_percentage").alias("comp_n")
    )
    active = h.select("user_id").distinct()
    commenters_df = active.join(comments.select("user_id").distinct(), "user_id", "left_semi")
    stats = with_scalars(
        comp,
        active.agg(F.count(F.lit(1)).alias("active_users")),
        commenters_df.agg(F.count(F.lit(1)).alias("commenters")),
        users.agg(F.count(F.lit(1)).alias("total_users")),
    )
    big = "decimal(38,0)"
    s100 = (F.coalesce(F.col("comp_sum"), F.lit(0)) * 100).cast(big)
    n = F.greatest(F.col("comp_n"), F.lit(1)).cast(big)
    a = F.greatest(F.col("active_users"), F.lit(1)).cast(big)
    t = F.greatest(F.col("total_users"), F.lit(1)).cast(big)
    c = F.col("commenters").cast(big)
    num = s100 * a * t + F.lit(6000) * c * n * t + F.lit(4000) * n * a * a
    den = F.lit(200) * n * a * t
    return stats.select(
        F.col("active_users").cast("bigint"),
        F.col("commenters").cast("bigint"),
        F.coalesce(F.try_divide(F.col("comp_sum").cast("double"), F.col("comp_n").cast("double")), F.lit(0.0)).alias(
            "avg_completion"
        ),
        F.col("total_users").cast("bigint"),
        F.least(F.lit(100).cast("bigint"), round_ratio_long(num, den)).alias("score"),
    )


# ---------------------------------------------------------------- activity


def daily_active_users(history: DataFrame, as_of: dt.datetime, period: str = "7d") -> DataFrame:
    """Distinct accounts per calendar date of their latest watch state in the period."""
    start, end = period_dates(period, as_of)
    return (
        history.filter(in_dates("last_watched", start, end))
        .groupBy(F.to_date("last_watched").alias("date"))
        .agg(F.countDistinct("user_id").alias("active_users"))
    )


def device_preferences(analytics: DataFrame, history: DataFrame, as_of: dt.datetime, period: str = "7d") -> DataFrame:
    """Distinct recently active accounts per device type, matching history to daily analytics on video and day.

    Both sides are reduced to distinct keys before the join, so the join
    never multiplies analytics rows by history rows.
    """
    start, end = period_dates(period, as_of)
    a = (
        analytics.filter(F.col("date").between(F.lit(start), F.lit(end)))
        .select("video_id", "date", "device_type").distinct()
    )
    h = (
        history.filter(in_dates("last_watched", start, end))
        .select("video_id", F.to_date("last_watched").alias("date"), "user_id").distinct()
    )
    per_device = (
        a.join(h, ["video_id", "date"]).select("device_type", "user_id").distinct()
        .groupBy("device_type").agg(F.count(F.lit(1)).alias("user_count"))
    )
    total = per_device.agg(F.sum("user_count").alias("all_users"))
    return with_scalars(per_device, total).select(
        "device_type", "user_count", round_ratio(F.lit(100) * F.col("user_count"), F.col("all_users"), 1).alias("percentage")
    )


def top_engaged_users(
    history: DataFrame, videos: DataFrame, users: DataFrame, as_of: dt.datetime, period: str = "30d", n: int = 20
) -> DataFrame:
    """The ``n`` accounts with the most watch time in the period."""
    start, end = period_dates(period, as_of)
    u = users.select(F.col("id").alias("user_id"), "email", "display_name")
    h = history_units(history.filter(in_dates("last_watched", start, end)), videos, "left").join(
        u.select("user_id"), "user_id", "left_semi"
    )
    agg = h.groupBy("user_id").agg(
        F.coalesce(F.sum("units"), F.lit(0).cast("decimal(38,0)")).alias("units"),
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct("profile_id").alias("profiles"),
        F.max("last_watched").alias("last_active"),
    )
    order = [F.col("units").desc(), F.col("user_id").asc()]
    top = agg.orderBy(*order).limit(n)
    return (
        top.join(u, "user_id", "left")
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
        .select(
            F.col("position").cast("bigint"), "user_id", "email",
            F.coalesce("display_name", F.lit("Anonymous")).alias("name"),
            units_to_seconds("units").alias("watch_seconds"), "videos", "profiles", "last_active",
        )
    )


def comments_per_user(comments: DataFrame, as_of: dt.datetime, period: str = "7d") -> DataFrame:
    """Comments in the period, distinct commenters and the mean per commenter (1 dp, 0 if none)."""
    start, end = period_dates(period, as_of)
    agg = comments.filter(in_dates("created_at", start, end)).agg(
        F.count(F.lit(1)).alias("total_comments"), F.countDistinct("user_id").alias("commenters")
    )
    return agg.select(
        "total_comments", "commenters",
        F.coalesce(round_ratio("total_comments", "commenters", 1), F.lit(0.0)).alias("avg_per_user"),
    )


# ---------------------------------------------------------------- growth


def daily_signups(users: DataFrame, as_of: dt.datetime, period: str = "30d") -> DataFrame:
    """New accounts per signup date in the period; days without signups are absent."""
    start, end = period_dates(period, as_of)
    return (
        users.filter(in_dates("created_at", start, end))
        .groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def cumulative_user_growth(
    users: DataFrame, as_of: dt.datetime, period: str = "30d", open_ended: bool = False
) -> DataFrame:
    """Daily signups in the period with a running total starting from all earlier signups.

    With ``open_ended`` the days after the period's last date are kept too
    (the users overview's form, which has no upper bound). The running sum is
    a window over the daily counts, whose size is bounded by the number of
    signup days, never over user rows.
    """
    start, end = period_dates(period, as_of)
    lo = dt.datetime.combine(start, dt.time())
    before = users.filter(F.col("created_at") < F.lit(lo)).agg(F.count(F.lit(1)).alias("base"))
    if open_ended:
        recent = users.filter(F.col("created_at") >= F.lit(lo))
    else:
        recent = users.filter(in_dates("created_at", start, end))
    daily = recent.groupBy(F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("new_users"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_scalars(daily, before).select(
        "date", "new_users", (F.col("base") + F.sum("new_users").over(w)).cast("bigint").alias("total_users")
    )


def profiles_per_user(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Account and profile totals and the mean profiles per account and per account with any."""
    u = users.agg(F.count(F.lit(1)).alias("total_users"))
    p = profiles.agg(
        F.count(F.lit(1)).alias("total_profiles"), F.countDistinct("user_id").alias("users_with_profiles")
    )
    return with_scalars(u, p).select(
        "total_users", "total_profiles", "users_with_profiles",
        F.coalesce(round_ratio("total_profiles", "total_users", 2), F.lit(0.0)).alias("avg_per_user"),
        F.coalesce(round_ratio("total_profiles", "users_with_profiles", 2), F.lit(0.0)).alias(
            "avg_per_user_with_profile"
        ),
    )


def user_counts(users: DataFrame, history: DataFrame, as_of: dt.datetime, period: str = "30d") -> DataFrame:
    """All accounts, accounts created in the period, and distinct accounts with history in it."""
    start, end = period_dates(period, as_of)
    u = users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(in_dates("created_at", start, end)).alias("new_users"),
    )
    a = history.filter(in_dates("last_watched", start, end)).agg(F.countDistinct("user_id").alias("active_users"))
    return with_scalars(u, a)


def registration_methods(users: DataFrame) -> DataFrame:
    """Accounts per sign-in method with their share at 1 dp and as a whole number."""
    per = users.groupBy(registration_method("oauth_provider", "email", "phone_number").alias("method")).agg(
        F.count(F.lit(1)).alias("users")
    )
    total = per.agg(F.sum("users").alias("all_users"))
    return with_scalars(per, total).select(
        "method", "users",
        round_ratio(F.lit(100) * F.col("users"), F.col("all_users"), 1).alias("percentage"),
        round_ratio_long(F.lit(100) * F.col("users"), F.col("all_users")).alias("percentage_whole"),
    )


def signup_counters(users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All accounts, signups today, and signups since the first of the month (no upper bound)."""
    today = as_of.date()
    month = dt.datetime(today.year, today.month, 1)
    return users.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(in_dates("created_at", today, today)).alias("today"),
        F.count_if(F.col("created_at") >= F.lit(month)).alias("this_month"),
    )


def recent_active_users(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accounts whose latest watch is within 7 and 30 exact days of ``as_of`` (later times count)."""
    latest = history.groupBy("user_id").agg(F.max("last_watched").alias("latest"))
    return latest.agg(
        F.count_if(F.col("latest") >= F.lit(as_of - dt.timedelta(days=7))).alias("active_7d"),
        F.count_if(F.col("latest") >= F.lit(as_of - dt.timedelta(days=30))).alias("active_30d"),
    )


def profile_distribution(profiles: DataFrame) -> DataFrame:
    """Accounts per number of profile rows; accounts with none are absent."""
    return (
        profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profile_count"))
        .groupBy("profile_count").agg(F.count(F.lit(1)).alias("users"))
    )


def visible_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles the picker shows: the index-0 placeholder is hidden once an account has more than five rows.

    The per-account row count is an aggregate joined back, not a window, so a
    very large account is counted with a partial aggregate instead of landing
    whole in one task.
    """
    counts = profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        profiles.join(counts, "user_id", "left")
        .filter(~F.coalesce((F.col("n") > 5) & (F.col("profile_index") == 0), F.lit(False)))
        .select(F.col("id").alias("profile_id"), "user_id", "profile_index", "name", "img", "is_profile")
    )


def lookup_users(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Accounts whose stored email equals a normalized key exactly; never exposes the password hash.

    ``emails`` has one column ``email`` of raw addresses; they are trimmed and
    lower-cased and de-duplicated before the semi-join-sized lookup.
    """
    keys = emails.select(normalize_email("email").alias("key_email")).filter(F.col("key_email").isNotNull()).distinct()
    u = users.select(F.col("email").alias("key_email"), F.col("id").alias("user_id"), "created_at", "display_name", "oauth_provider")
    return keys.join(u, "key_email")


# ---------------------------------------------------------------- nested account record


def _ordered_list(df: DataFrame, key: str, order_col: str, fields: list[str], name: str) -> DataFrame:
    """Per ``key``, the rows as a list of structs ordered by ``order_col``."""
    return df.groupBy(key).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("_k"), F.struct(*fields).alias("_v")))),
            lambda x: x["_v"],
        ).alias(name)
    )


def user_report(
    users: DataFrame,
    profiles: DataFrame,
    watchlist: DataFrame,
    history: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    n_recent: int = 20,
    n_categories: int = 5,
) -> DataFrame:
    """One nested record per account: attributes, per-profile stats, recent history,
    favourite categories, comment stats and detail figures. Missing parts are empty lists.

    Every list is bounded (``n_recent``, ``n_categories``, the account's
    profiles) and built from per-account parts that are already aggregated.
    """
    pws = profile_watch_stats(profiles, history, videos)
    prof = _ordered_list(
        pws, "user_id", "profile_index",
        ["profile_id", "profile_index", "name", "img", "videos_watched", "watch_seconds", "watch_hours"], "profiles",
    )
    recent = _ordered_list(
        recent_watch_history(history, videos, n_recent), "user_id", "position",
        ["position", "video_id", "title", "thumbnail_url", "watch_position", "completion_percentage", "last_watched"],
        "recent",
    )
    hist = _history_per_user(history, videos)
    totals = hist.select("user_id", F.col("history_rows").alias("all_rows"))
    cats = _ordered_list(
        favorite_categories(history, videos, n_categories, totals), "user_id", "position",
        ["position", "category", "rows", "percentage"], "categories",
    )
    detail = _detail_from_parts(
        users, _profile_counts(profiles), _watchlist_counts(profiles, watchlist), hist, _comment_counts(comments)
    )
    detail = detail.select(
        "user_id",
        F.struct(
            "videos_watched", "watch_seconds", "watch_hours", "avg_minutes", "comments_count",
            "profiles_count", "watchlist_count", "engagement_score",
        ).alias("detail"),
        F.col("comments_count").alias("_cc"),
        "comment_likes",
    )
    u = users.select(
        F.col("id").alias("user_id"), "email", "display_name", "phone_number", "oauth_provider", "avatar_url", "created_at"
    )
    j = u.join(prof, "user_id", "left").join(recent, "user_id", "left").join(cats, "user_id", "left").join(
        detail, "user_id", "left"
    )

    def empty(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.array().cast(j.schema[c].dataType)).alias(c)

    return j.select(
        "user_id", "email", "display_name", "phone_number", "oauth_provider", "avatar_url", "created_at",
        empty("profiles"), empty("recent"), empty("categories"),
        _zero("_cc").alias("comments_count"), _zero("comment_likes").alias("comment_likes"), "detail",
    )
