"""Physical plans: no cartesian products, no Python in the report plans, filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelpulse.plans import audience_reports, content_reports

REPORTS = {
    **{n: getattr(audience_reports, n) for n in [
        "user_metrics", "list_users_page", "user_detail_stats", "user_report", "profile_watch_stats",
        "recent_watch_history", "favorite_categories", "period_watch_time", "watch_time_distribution",
        "platform_engagement_score", "daily_active_users", "device_preferences", "top_engaged_users",
        "cumulative_user_growth", "registration_methods", "visible_profiles",
    ]},
    **{n: getattr(content_reports, n) for n in [
        "dashboard_stats", "catalog_overview", "legacy_overview", "top_videos", "recent_top_videos", "video_report",
        "admin_video_list", "browse_home", "browse_category", "search_videos", "list_objects", "check_objects",
        "storage_stats", "user_documents", "profile_watchlist",
    ]},
}


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_cartesian_product_and_no_python(spark, data_dir, name):
    plan = plan_of(REPORTS[name](spark, f"{data_dir}/sf0.01"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize(
    "name,column",
    [("daily_active_users", "last_watched"), ("period_watch_time", "last_watched"), ("comments_per_user", "created_at"),
     ("daily_signups", "created_at")],
)
def test_period_bounds_reach_the_parquet_scan(spark, data_dir, name, column):
    plan = plan_of(getattr(audience_reports, name)(spark, f"{data_dir}/sf0.01"))
    assert f"GreaterThanOrEqual({column}," in plan and f"LessThan({column}," in plan


def test_period_bounds_on_daily_counters_reach_the_scan(spark, data_dir):
    plan = plan_of(content_reports.views_trend(spark, f"{data_dir}/sf0.01"))
    assert "GreaterThanOrEqual(date," in plan and "LessThanOrEqual(date," in plan


def test_top_n_per_account_limits_before_the_shuffle(spark, data_dir):
    plan = plan_of(audience_reports.recent_watch_history(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_the_columns_used(spark, data_dir):
    plan = plan_of(audience_reports.daily_active_users(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<user_id:string,last_watched:timestamp_ntz>" in plan
