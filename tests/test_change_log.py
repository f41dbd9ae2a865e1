"""The whole request log, the activity log, due releases and the stored home page."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import catalog as CT
from reelpulse.operators import change_log as CL
from reelpulse.operators.catalog_changes import publish_due_videos, seed_categories, seed_rows
from reelpulse.plans.maintenance_jobs import REPLAYED
from reelpulse.schemas import MEDIA_BASE_URL, SCHEMAS
from reelpulse.sources.tables import Catalog, read_or_none
from tests import test_account_feed, test_change_streams

DAY = dt.datetime(2025, 12, 1)


def table(spark, name, rows):
    return spark.createDataFrame([{c: r.get(c) for c in SCHEMAS[name].names} for r in rows], SCHEMAS[name])


def stored(spark, frames, folder):
    """Each frame written and read back."""
    out = {}
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}")
        out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def test_whole_log_equals_both_plain_replays_however_it_is_split(spark, data_dir, tmp_out):
    root = f"{data_dir}/sf0.01"
    c = Catalog(spark, root)
    tables = {t: c.table(t) for t in REPLAYED}
    out = stored(spark, CL.replay_change_log(tables, c.change_requests, MEDIA_BASE_URL), f"{tmp_out}/whole")
    accounts = test_account_feed.replay(root)
    assert out["users"].count() == len(accounts["accounts"])
    assert out["profiles"].count() == len(accounts["profiles"])
    assert out["videos"].count() == len(test_change_streams.replay(root))
    assert {r.email for r in out["users"].collect()} == {email for _, email, *_ in accounts["accounts"]}
    for parent, key in (("users", "user_id"), ("profiles", "profile_id"), ("videos", "video_id")):
        gone = tables[parent].join(out[parent], "id", "left_anti").select(F.col("id").alias(key))
        assert gone.count() > 0
        for child in ("profiles", "watchlist", "watch_history", "comments", "video_analytics", "featured_content"):
            if key in out[child].columns:
                assert out[child].join(gone, key, "left_semi").count() == 0

    cut = c.change_requests.selectExpr("percentile_disc(0.4) WITHIN GROUP (ORDER BY seq) AS m").first().m
    state = dict(tables)
    for i, part in enumerate((F.col("seq") <= cut, F.col("seq") > cut)):
        state = stored(spark, CL.replay_change_log(state, c.change_requests.filter(part), MEDIA_BASE_URL), f"{tmp_out}/part{i}")
    for name in [*REPLAYED, "featured_content"]:
        assert state[name].count() == out[name].count(), name
    keys = ["id", "title", "status", "category", "published_at"]
    assert state["videos"].select(keys).exceptAll(out["videos"].select(keys)).count() == 0


@pytest.fixture(scope="module")
def staff(spark):
    """Made-up staff, videos and requests."""
    admins = table(spark, "admins", [
        {"id": "boss", "email": "b@x.y", "role": "super_admin", "is_active": True}, {"id": "old", "email": "o@x.y", "role": "editor", "is_active": False},
    ])
    videos = table(spark, "videos", [
        {"id": "v1", "title": "First", "category": "world", "status": "draft", "r2_key": "videos/1.mp4", "featured": False, "created_at": DAY},
        {"id": "v2", "title": "Second", "category": "world", "status": "published", "featured": False, "created_at": DAY},
    ])
    bodies = [
        ("publish", "v1", {}), ("patch", "v1", {"title": "Renamed"}), ("patch", "v1", {"views": 5}), ("publish", "v2", {}), ("delete", "v1", {}),
        ("publish", "v1", {}), ("login", "boss", {"success": True, "ip": ""}), ("login", "old", {"success": True, "ip": "192.0.2.1"}),
        ("login", "boss", {"success": False}), ("create", None, {"title": "New", "category": "world"}),
        ("register_admin", None, {"email": "n@x.y", "name": "N", "password_hash": "made-up"}), ("patch", "v2", {"title": "Again"}), ("delete", "v2", {}),
    ]
    rows = [{"seq": i, "ts": DAY, "actor_id": "boss", "kind": k, "target_id": t, "body": json.dumps(b)} for i, (k, t, b) in enumerate(bodies)]
    return admins, videos, table(spark, "change_requests", rows + rows[:3])


def test_activity_log_names_titles_as_they_were_and_takes_each_entry_once(spark, staff, tmp_out):
    admins, videos, requests = staff
    entries = CL.staff_activity(videos, admins, requests, MEDIA_BASE_URL)
    found = {r.seq: (r.action, r.entity_type, r.entity_ref, r.title, r.ip_address) for r in entries.collect()}
    assert found == {
        0: ("publish", "video", "v1", "First", None), 1: ("update", "video", "v1", None, None), 4: ("delete", "video", "v1", "Renamed", None),
        6: ("login", None, None, None, "unknown"), 9: ("create", "video", "seq:9", "New", None), 10: ("create_admin", "admin", "seq:10", None, None),
        11: ("update", "video", "v2", None, None), 12: ("delete", "video", "v2", "Again", None),
    }
    path = f"{tmp_out}/log"
    for part in (entries.filter("seq < 5"), entries, entries):
        CL.append_activity(part, read_or_none(spark, path), path)
    assert spark.read.parquet(path).count() == len(found)


def test_due_videos_are_published_once(spark):
    now = dt.datetime(2025, 12, 31, 23, 59, 59)
    base = {"title": "T", "category": "world", "status": "scheduled", "featured": False, "created_at": DAY, "video_url": "u"}
    videos = table(spark, "videos", [
        base | {"id": "due", "scheduled_at": now, "published_at": DAY}, base | {"id": "later", "scheduled_at": now + dt.timedelta(microseconds=1)},
        base | {"id": "never"}, base | {"id": "empty", "scheduled_at": DAY, "video_url": "", "r2_key": None}, base | {"id": "draft", "status": "draft", "scheduled_at": DAY},
    ])
    body = {"title": "Up", "category": "world", "videoR2Key": "videos/9.mp4", "status": "scheduled", "scheduledAt": "2025-12-05T10:00:00Z"}
    requests = table(spark, "change_requests", [{"seq": 7, "ts": DAY, "kind": "upload", "body": json.dumps(body)}])
    out = publish_due_videos(videos, requests, MEDIA_BASE_URL, now)
    assert {r.video_ref: (r.outcome, r.status, r.published_at) for r in out["outcome"].collect()} == {
        "due": ("published", "published", now), "seq:7": ("published", "published", now), "later": ("not_due", "scheduled", None),
        "never": ("not_due", "scheduled", None), "empty": ("no_source", "scheduled", None),
    }
    again = publish_due_videos(out["videos"], requests.limit(0), MEDIA_BASE_URL, now)
    assert again["publishes"].count() == 0 and again["videos"].count() == 6


def test_only_stale_home_pages_are_rewritten(spark, staff, tmp_out):
    _, videos, _ = staff
    path, later = f"{tmp_out}/pages", DAY + dt.timedelta(minutes=5)
    assert CT.refresh_browse_snapshot(videos, path, DAY, ["KH", "FR"]) == ["FR", "KH"]
    assert CT.refresh_browse_snapshot(videos, path, later, ["KH", "FR"]) == []
    CT.mark_browse_stale(spark, path, later, ["FR"])
    assert CT.refresh_browse_snapshot(videos.filter("id = 'v1'"), path, later, ["KH", "FR"]) == ["FR"]
    shown = {r.region: sum(len(s.video_ids) for s in r.shelves) for r in CT.read_browse_snapshot(spark, path, later + dt.timedelta(seconds=1)).collect()}
    assert shown["FR"] == 0 and shown["KH"] > 0


def test_seeding_accepts_rows_in_order_and_adds_nothing_twice(spark):
    schema = "id int, name string, slug string"
    there = spark.createDataFrame([(0, "a", "a")], schema)
    rows = spark.createDataFrame([(1, "b", "a"), (2, "c", "c"), (3, "c", "d"), (4, "d", "d"), (5, "e", "c"), (6, None, "x"), (7, None, "y")], schema)
    seeded = seed_rows(there, rows, [["name"], ["slug"]], ["id"])
    assert sorted(r.id for r in seeded.collect()) == [0, 2, 4, 6, 7]
    videos = table(spark, "videos", [{"id": str(i), "category": c} for i, c in enumerate(["world", "b_c", "b-c", "b_c", "Music", "music"])])
    once = seed_categories(videos)
    assert [(r.name, r.slug) for r in once.filter("from_catalog").collect()] == [("b-c", "b-c")]
    assert seed_categories(videos, once).count() == once.count() == 11
