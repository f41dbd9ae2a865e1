"""Audience reports over a table root: each function takes ``(spark, root)``.

``root`` is the folder holding one Parquet table per name. The report clock
comes from the session conf ``reelpulse.as_of`` or the default closing time
of the current exports; parameters default to the staff console's defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelpulse.functions.periods import resolve_as_of
from reelpulse.operators import audience as A
from reelpulse.operators import churn as CH
from reelpulse.operators import viewing as V
from reelpulse.session import scratch_dir
from reelpulse.sources.tables import Catalog


def user_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The flagship per-account report."""
    c = Catalog(spark, root)
    return A.user_metrics(c.users, c.profiles, c.watchlist, c.watch_history, c.videos, resolve_as_of(spark))


def watch_facts(spark: SparkSession, root: str) -> DataFrame:
    """Watch history joined to the catalog with exact watch seconds per row; the input of every watch-time figure."""
    c = Catalog(spark, root)
    return A.watch_facts(c.watch_history, c.videos)


def filter_users(spark: SparkSession, root: str) -> DataFrame:
    """The staff user search: text ``Ka``, email sign-in, first half of 2025."""
    c = Catalog(spark, root)
    return A.filter_users(c.users, "Ka", "email", dt.date(2025, 1, 1), dt.date(2025, 6, 30))


def list_users_page(spark: SparkSession, root: str) -> DataFrame:
    """The staff user list: page 1 (20 rows, newest signups first) of the per-account report with match and page counts."""
    return A.list_users_page(user_metrics(spark, root), "created_at", "desc", 1, 20)


def user_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Account counts by engagement band, churn and health over the per-account report."""
    return A.user_segment_summary(user_metrics(spark, root))


def user_detail_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-account detail figures: videos, watch time, mean minutes, comments, saved titles, detail score."""
    c = Catalog(spark, root)
    return A.user_detail_stats(c.users, c.profiles, c.watchlist, c.watch_history, c.videos, c.comments)


def user_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested record per account as the staff account page shows it."""
    c = Catalog(spark, root)
    return A.user_report(c.users, c.profiles, c.watchlist, c.watch_history, c.videos, c.comments)


def profile_watch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per viewer profile (idle ones included): distinct videos and watch time."""
    c = Catalog(spark, root)
    return A.profile_watch_stats(c.profiles, c.watch_history, c.videos)


def recent_watch_history(spark: SparkSession, root: str) -> DataFrame:
    """Each account's twenty most recently watched titles."""
    c = Catalog(spark, root)
    return A.recent_watch_history(c.watch_history, c.videos, 20)


def favorite_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each account's five most watched categories and their share of its history."""
    c = Catalog(spark, root)
    return A.favorite_categories(c.watch_history, c.videos, 5)


def user_comment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per account: comments written and likes received."""
    c = Catalog(spark, root)
    return A.user_comment_stats(c.users, c.comments)


def period_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Watch hours in the last thirty days and mean minutes per active account."""
    c = Catalog(spark, root)
    return A.period_watch_time(c.watch_history, c.videos, resolve_as_of(spark), "30d")


def lifetime_watch_stats(spark: SparkSession, root: str) -> DataFrame:
    """All-time mean watch minutes per history row and total watch hours."""
    c = Catalog(spark, root)
    return A.lifetime_watch_stats(c.watch_history, c.videos)


def watch_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Accounts active in the last thirty days bucketed by watch hours (all five buckets)."""
    c = Catalog(spark, root)
    return A.watch_time_distribution(c.watch_history, c.videos, resolve_as_of(spark), "30d")


def platform_engagement_score(spark: SparkSession, root: str) -> DataFrame:
    """The platform engagement score for the last thirty days."""
    c = Catalog(spark, root)
    return A.platform_engagement_score(c.watch_history, c.comments, c.users, resolve_as_of(spark), "30d")


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts per day over the last week, by their latest watch state."""
    c = Catalog(spark, root)
    return A.daily_active_users(c.watch_history, resolve_as_of(spark), "7d")


def device_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Share of recently active accounts per device type."""
    c = Catalog(spark, root)
    return A.device_preferences(c.video_analytics, c.watch_history, resolve_as_of(spark), "7d")


def top_engaged_users(spark: SparkSession, root: str) -> DataFrame:
    """The twenty accounts with the most watch time in the last thirty days."""
    c = Catalog(spark, root)
    return A.top_engaged_users(c.watch_history, c.videos, c.users, resolve_as_of(spark), "30d", 20)


def comments_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Comments in the last week and the mean per commenting account."""
    c = Catalog(spark, root)
    return A.comments_per_user(c.comments, resolve_as_of(spark), "7d")


def daily_signups(spark: SparkSession, root: str) -> DataFrame:
    """New accounts per day over the last thirty days."""
    c = Catalog(spark, root)
    return A.daily_signups(c.users, resolve_as_of(spark), "30d")


def cumulative_user_growth(spark: SparkSession, root: str) -> DataFrame:
    """Daily signups in the last thirty days with the running account total."""
    c = Catalog(spark, root)
    return A.cumulative_user_growth(c.users, resolve_as_of(spark), "30d")


def profiles_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Account and profile totals with mean profiles per account."""
    c = Catalog(spark, root)
    return A.profiles_per_user(c.users, c.profiles)


def user_counts(spark: SparkSession, root: str) -> DataFrame:
    """All accounts, new accounts and active accounts over the last thirty days."""
    c = Catalog(spark, root)
    return A.user_counts(c.users, c.watch_history, resolve_as_of(spark), "30d")


def registration_methods(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per sign-in method with their shares."""
    c = Catalog(spark, root)
    return A.registration_methods(c.users)


def signup_counters(spark: SparkSession, root: str) -> DataFrame:
    """All accounts, signups today and signups this month."""
    c = Catalog(spark, root)
    return A.signup_counters(c.users, resolve_as_of(spark))


def recent_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Accounts active within the last 7 and 30 days of exact elapsed time."""
    c = Catalog(spark, root)
    return A.recent_active_users(c.watch_history, resolve_as_of(spark))


def profile_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts have each number of profiles."""
    c = Catalog(spark, root)
    return A.profile_distribution(c.profiles)


def visible_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profiles each account's profile picker shows."""
    c = Catalog(spark, root)
    return A.visible_profiles(c.profiles)


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    """The signup duplicate check: stored accounts for every address in the signup requests."""
    from reelpulse.sources.requests import request_field

    c = Catalog(spark, root)
    emails = request_field(c.change_requests, "signup", "email")
    return A.lookup_users(c.users, emails)


def playback_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each account's viewing sessions, parted by more than thirty idle minutes."""
    return V.playback_sessions(Catalog(spark, root).playback_events)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by sign-up month, and how many of them watched something in each later month."""
    c = Catalog(spark, root)
    return V.retention_cohorts(c.users, c.playback_events)


def concurrent_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Per clock hour the greatest number of accounts watching at one moment, when that was, and all accounts of the hour."""
    return V.concurrent_viewers(Catalog(spark, root).playback_events)


def run_forecast_churn(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write every account's chance of a silent week, and the forecast's error over the last known week."""
    c, as_of = Catalog(spark, root), resolve_as_of(spark)
    written = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("churn_forecast", "forecast_error")}
    CH.forecast_churn(c.users, c.playback_events, as_of).write.mode("errorifexists").parquet(written["churn_forecast"])
    forecast = spark.read.parquet(written["churn_forecast"])
    CH.forecast_error(forecast, c.playback_events, as_of).write.mode("errorifexists").parquet(written["forecast_error"])
    return written


def forecast_churn(spark: SparkSession, root: str) -> DataFrame:
    """How likely each account is to watch nothing in the coming week, and the same for the last known week with its outcome."""
    return spark.read.parquet(run_forecast_churn(spark, root, scratch_dir(spark, "churn"))["churn_forecast"])
