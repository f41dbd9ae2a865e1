"""Operators on small hand-built tables with odd rows, checked against hand-worked answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelpulse.operators import account_changes as AC
from reelpulse.operators import audience as A
from reelpulse.operators import catalog as CT
from reelpulse.operators import catalog_changes as CC
from reelpulse.operators.common import number_within_groups
from reelpulse.schemas import SCHEMAS

AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)
T0 = dt.datetime(2025, 12, 30, 12, 0, 0)


def table(spark, name, rows):
    """A table with the store schema; ``rows`` are dicts, missing columns are null."""
    cols = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def requests(spark, rows):
    return table(spark, "change_requests", rows)


def test_user_metrics_does_not_inflate_watch_time(spark):
    users = table(spark, "users", [{"id": "u1", "password_hash": "h", "created_at": T0, "display_name": "A", "avatar_url": "x"}])
    profiles = table(spark, "profiles", [
        {"id": "p1", "user_id": "u1", "profile_index": 0, "name": "Add Profile", "img": "i", "is_profile": False, "created_at": T0},
        {"id": "p2", "user_id": "u1", "profile_index": 1, "name": "kids", "img": "i", "is_profile": True, "created_at": T0},
    ])
    watchlist = table(spark, "watchlist", [
        {"id": f"w{i}", "profile_id": "p2", "movie_id": i, "title": "t", "added_at": T0} for i in range(3)
    ])
    videos = table(spark, "videos", [{"id": "v1", "title": "t", "category": "music", "status": "published", "duration": 3600}])
    history = table(spark, "watch_history", [
        {"id": "h1", "user_id": "u1", "profile_id": "p2", "video_id": "v1", "completion_percentage": Decimal("100"), "last_watched": T0},
        {"id": "h2", "user_id": "u1", "profile_id": "p2", "video_id": "gone", "completion_percentage": Decimal("50"), "last_watched": T0},
    ])
    row = A.user_metrics(users, profiles, watchlist, history, videos, AS_OF).collect()[0]
    assert row.total_watch_hours == 1.0
    assert row.videos_watched == 2 and row.profiles_count == 2 and row.watchlist_count == 3
    # 4·1 + 0.6·2 + 4·2 + 0.5·3 = 14.7 → 15
    assert row.engagement_score == 15 and row.churn_risk == "low" and row.segment == "casual"
    assert row.days_since_signup == 1 and row.has_issues is False


def test_watch_time_distribution_always_has_five_buckets(spark):
    videos = table(spark, "videos", [{"id": "v1", "title": "t", "category": "music", "status": "draft", "duration": 1800}])
    history = table(spark, "watch_history", [
        {"id": f"h{i}", "user_id": "u1", "profile_id": "p", "video_id": "v1", "completion_percentage": Decimal("100"),
         "last_watched": T0} for i in range(3)
    ])
    rows = {r.bucket: r.users for r in A.watch_time_distribution(history, videos, AS_OF).collect()}
    assert rows == {"0-1h": 0, "1-5h": 1, "5-10h": 0, "10-20h": 0, "20+h": 0}


def test_visible_profiles_hides_placeholder_after_five(spark):
    rows = [{"id": f"a{i}", "user_id": "a", "profile_index": i, "name": "n", "img": "i", "is_profile": i > 0} for i in range(5)]
    rows += [{"id": f"b{i}", "user_id": "b", "profile_index": i, "name": "n", "img": "i", "is_profile": i > 0} for i in range(6)]
    got = A.visible_profiles(table(spark, "profiles", rows))
    idx = sorted((r.user_id, r.profile_index) for r in got.collect())
    assert [i for u, i in idx if u == "a"] == [0, 1, 2, 3, 4]
    assert [i for u, i in idx if u == "b"] == [1, 2, 3, 4, 5]


def test_number_within_groups_matches_row_number_on_a_hot_group(spark):
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 7}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, x long")
    got = number_within_groups(df, ["g"], [F.col("x").desc()], partitions=8)
    from pyspark.sql import Window

    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(F.col("x").desc())))
    assert sorted(got.collect()) == sorted(want.collect())


def test_featured_videos_keep_curated_order_without_top_up(spark):
    rows = [
        {"id": "a", "title": "a", "category": "music", "status": "published", "featured": True, "featured_order": 2, "created_at": T0},
        {"id": "b", "title": "b", "category": "music", "status": "published", "featured": True, "featured_order": None, "created_at": T0},
        {"id": "c", "title": "c", "category": "music", "status": "published", "featured": True, "featured_order": 1, "created_at": T0},
        {"id": "d", "title": "d", "category": "music", "status": "published", "featured": False, "views": 100, "created_at": T0},
    ]
    got = CT.featured_videos(table(spark, "videos", rows)).orderBy("position").collect()
    assert [r.id for r in got] == ["b", "c", "a"] and {r.tier for r in got} == {1}


def test_delete_and_reindex_profiles(spark):
    rows = [{"id": f"{u}{i}", "user_id": u, "profile_index": i, "name": "n", "img": "i", "is_profile": i > 0}
            for u in ("x", "y") for i in range(4)]
    profiles = table(spark, "profiles", rows)
    empty = {t: table(spark, t, []) for t in ("watchlist", "watch_history", "comments")}
    reqs = requests(spark, [
        {"seq": 1, "ts": T0, "kind": "delete_profile", "target_id": "x", "body": '{"profile_index": 1}'},
        {"seq": 2, "ts": T0, "kind": "delete_profile", "target_id": "y", "body": '{"profile_index": 0}'},
        {"seq": 2, "ts": T0, "kind": "delete_profile", "target_id": "y", "body": '{"profile_index": 0}'},
    ])
    out = AC.delete_and_reindex_profiles(profiles, empty["watchlist"], empty["watch_history"], empty["comments"], reqs)
    got = sorted((r.user_id, r.profile_index) for r in out["outcome"].collect())
    assert got == [("x", 0), ("x", 1), ("x", 2), ("y", 1), ("y", 2), ("y", 3)]
    assert [r.target_id for r in out["rejects"].collect()] == ["y"]


def test_patch_videos_absent_keeps_null_clears_and_bad_patches_are_rejected(spark):
    videos = table(spark, "videos", [
        {"id": "v", "title": "t", "category": "music", "status": "draft", "badge": "hot", "updated_at": T0},
        {"id": "w", "title": "t", "category": "Music", "status": "draft", "badge": "x", "updated_at": T0},
    ])
    later = T0 + dt.timedelta(hours=1)
    reqs = requests(spark, [
        {"seq": 1, "ts": later, "kind": "patch", "target_id": "v", "body": '{"badge": null}'},
        {"seq": 2, "ts": later, "kind": "patch", "target_id": "v", "body": "{}"},
        {"seq": 3, "ts": later, "kind": "patch", "target_id": "v", "body": '{"views": 1}'},
        {"seq": 4, "ts": later, "kind": "patch", "target_id": "w", "body": '{"badge": "new"}'},
        {"seq": 5, "ts": later, "kind": "patch", "target_id": "w", "body": '{"category": "music"}'},
        {"seq": 6, "ts": later, "kind": "patch", "target_id": "w", "body": '{"badge": "newer"}'},
        {"seq": 7, "ts": later, "kind": "patch", "target_id": "nope", "body": '{"badge": "z"}'},
    ])
    out = CC.patch_videos(videos, reqs)
    rows = {r.id: r for r in out["outcome"].collect()}
    assert rows["v"].badge is None and rows["v"].title == "t" and rows["v"].updated_at == later
    assert rows["w"].category == "music" and rows["w"].badge == "newer"
    assert sorted(r.seq for r in out["rejects"].collect()) == [2, 3, 4, 7]


def test_backfill_orientation_sets_both_when_either_is_missing(spark):
    videos = table(spark, "videos", [
        {"id": "a", "title": "t", "category": "music", "aspect_ratio": None, "orientation": "portrait"},
        {"id": "b", "title": "t", "category": "music", "aspect_ratio": "", "orientation": "square"},
    ])
    got = {r.id: r for r in CC.backfill_orientation(videos)["outcome"].collect()}
    assert (got["a"].aspect_ratio, got["a"].orientation, got["a"].changed) == ("16:9", "landscape", True)
    assert (got["b"].aspect_ratio, got["b"].orientation, got["b"].changed) == ("", "square", False)


def test_reload_catalog_marker_matches_inside_words(spark):
    videos = table(spark, "videos", [
        {"id": "a", "title": "t", "category": "music", "tags": '["latest"]'},
        {"id": "b", "title": "t", "category": "music", "tags": None},
        {"id": "c", "title": "t", "category": "music", "tags": '["TEST"]'},
    ])
    empty = {t: table(spark, t, []) for t in ("video_analytics", "watch_history", "comments")}
    out = CC.reload_catalog(videos, empty["video_analytics"], empty["watch_history"], empty["comments"])
    assert [r.id for r in out["videos"].collect()] == ["b"]


def test_register_users_first_valid_request_wins(spark):
    # Made-up signups and password hashes for the test.
    users = table(spark, "users", [{"id": "u0", "email": "old@x.io", "password_hash": "h", "created_at": T0}])
    profiles = table(spark, "profiles", [])
    reqs = requests(spark, [
        {"seq": 1, "ts": T0, "kind": "signup", "body": '{"email": " pad@x.io", "password_hash": "h"}'},
        {"seq": 2, "ts": T0, "kind": "signup", "body": '{"email": "New@X.io", "password_hash": "h"}'},
        {"seq": 3, "ts": T0, "kind": "signup", "body": '{"email": "new@x.io", "password_hash": "h"}'},
        {"seq": 4, "ts": T0, "kind": "signup", "body": '{"email": "old@x.io", "password_hash": "h"}'},
        {"seq": 5, "ts": T0, "kind": "signup", "body": '{"email": "ok@x.io", "password_hash": ""}'},
        {"seq": 6, "ts": T0, "kind": "signup", "body": "{not json"},
    ])
    out = AC.register_users(users, profiles, reqs)
    got = {r.seq: (r.accepted, r.reason, r.email) for r in out["outcome"].collect()}
    assert got[1][:2] == (False, "invalid_email")
    assert got[2] == (True, None, "new@x.io")
    assert got[3][:2] == (False, "duplicate_email")
    assert got[4][:2] == (False, "email_taken")
    assert got[5][:2] == (False, "missing_password")
    assert got[6][:2] == (False, "invalid_email")
    assert out["profiles"].count() == 2


def test_append_profiles_takes_next_index_after_highest(spark):
    users = table(spark, "users", [{"id": "u", "password_hash": "h", "created_at": T0}])
    profiles = table(spark, "profiles", [
        {"id": "p0", "user_id": "u", "profile_index": 0, "name": "n", "img": "i", "is_profile": False, "created_at": T0},
        {"id": "p3", "user_id": "u", "profile_index": 3, "name": "n", "img": "i", "is_profile": True, "created_at": T0},
    ])
    reqs = requests(spark, [
        {"seq": 2, "ts": T0, "kind": "add_profile", "target_id": "u", "body": '{"name": "b", "img": "i"}'},
        {"seq": 1, "ts": T0, "kind": "add_profile", "target_id": "u", "body": '{"name": "a", "img": "i"}'},
        {"seq": 3, "ts": T0, "kind": "add_profile", "target_id": "u", "body": '{"name": "c"}'},
        {"seq": 4, "ts": T0, "kind": "add_profile", "target_id": "nobody", "body": '{"name": "d", "img": "i"}'},
    ])
    out = AC.append_profiles(users, profiles, reqs)
    assert sorted((r.seq, r.profile_index) for r in out["outcome"].collect()) == [(1, 4), (2, 5)]
    assert sorted(r.seq for r in out["rejects"].collect()) == [3, 4]


def test_section_shelf_answers_unknown_keys_with_latest(spark):
    rows = [
        {"id": f"v{i}", "title": "t", "category": "comedy" if i % 2 else "music", "status": "published",
         "created_at": T0 - dt.timedelta(days=i), "likes": i, "views": 100 - i, "tags": '["Funny"]' if i == 4 else None}
        for i in range(25)
    ]
    videos = table(spark, "videos", rows)
    latest = [r.id for r in CT.section_shelf(videos, "no_such_shelf").orderBy("position").collect()]
    assert latest == [f"v{i}" for i in range(18)]
    comedy = [r.id for r in CT.section_shelf(videos, "comedy").orderBy("position").collect()]
    assert comedy == [f"v{i}" for i in range(25) if i % 2 or i == 4][:18]
    best = [r.id for r in CT.section_shelf(videos, "best_hit").orderBy("position").collect()]
    assert best == [f"v{i}" for i in range(24, 14, -1)]


def test_browse_category_pages_follow_their_rules(spark, data_dir):
    from reelpulse.sources.tables import Catalog

    videos = Catalog(spark, f"{data_dir}/sf0.01").videos
    got = CT.browse_category(videos)
    rows = got.join(videos.select(F.col("id").alias("video_id"), "category", "subcategory", "status", "age_rating", "created_at")
                    .withColumnRenamed("subcategory", "video_sub"), "video_id").collect()
    assert rows, "the pages should not be empty on this catalog"
    pages = {slug: (cat, sizes) for slug, cat, sizes in CT.CATEGORY_PAGES}
    by_shelf = {}
    for r in rows:
        cat, sizes = pages[r.page]
        assert r.status == "published" and r.category == cat and r.video_sub == r.subcategory
        if r.page == "kids":
            assert r.age_rating == "all"
        assert 1 <= r.shelf <= 3
        by_shelf.setdefault((r.page, r.shelf), []).append(r)
    for (page, shelf), items in by_shelf.items():
        items.sort(key=lambda r: r.position)
        assert [r.position for r in items] == list(range(1, len(items) + 1))
        assert len(items) <= pages[page][1][shelf - 1]
        stamps = [r.created_at for r in items]
        assert stamps == sorted(stamps, reverse=True)


def test_cumulative_growth_closed_and_open_ended(spark):
    base = dt.datetime(2025, 11, 1)
    rows = [{"id": f"e{i}", "password_hash": "h", "created_at": base} for i in range(5)]
    rows += [{"id": "a", "password_hash": "h", "created_at": dt.datetime(2025, 12, 5, 1)},
             {"id": "b", "password_hash": "h", "created_at": dt.datetime(2025, 12, 5, 2)},
             {"id": "c", "password_hash": "h", "created_at": dt.datetime(2025, 12, 9)},
             {"id": "late", "password_hash": "h", "created_at": dt.datetime(2026, 1, 2)}]
    users = table(spark, "users", rows)
    closed = [(r.date.day, r.new_users, r.total_users) for r in A.cumulative_user_growth(users, AS_OF).orderBy("date").collect()]
    assert closed == [(5, 2, 7), (9, 1, 8)]
    opened = A.cumulative_user_growth(users, AS_OF, open_ended=True).orderBy("date").collect()
    assert [(r.new_users, r.total_users) for r in opened] == [(2, 7), (1, 8), (1, 9)]
