"""The staff change stream against a one-request-at-a-time replay written plainly in Python."""

from __future__ import annotations

import json
import os
import re

import duckdb
import pytest

from reelpulse.schemas import CATEGORIES, VIDEO_STATUSES
from reelpulse.sources.tables import Catalog
from tests.compare import diff

PATCHABLE = [
    "title", "title_km", "description", "description_km", "thumbnail_url", "preview_url", "video_url", "r2_key",
    "category", "subcategory", "section", "duration", "badge", "tags", "language", "status", "featured",
    "featured_order", "age_rating",
]


def text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def blank(v):
    return v is None or v == ""


def snake(k):
    return re.sub(r"([a-z])([A-Z])", r"\1_\2", k).lower()


def body_of(raw):
    try:
        b = json.loads(raw)
    except (TypeError, ValueError):
        return None
    return b if isinstance(b, dict) else None


def refusal(kind, body, target, may_delete, state):
    """The first rule that a staff request breaks, or None."""
    if kind in ("upload", "create", "patch") and body is None:
        return "malformed_body"
    if kind in ("upload", "create"):
        row = {snake(k) if kind == "upload" else k: text(v) for k, v in body.items()}
        key = row.get("video_r2key") or row.get("r2_key")
        if blank(row.get("title")) or blank(row.get("category")) or (kind == "upload" and blank(key)):
            return "missing_field"
        return None if row["category"] in CATEGORIES else "bad_category"
    if kind == "patch" and not any(k in PATCHABLE for k in body):
        return "no_allowed_field"
    if kind == "delete" and not may_delete:
        return "forbidden"
    if target not in state:
        return "unknown_video"
    if kind == "patch":
        row = state[target] | {k: text(v) for k, v in body.items() if k in PATCHABLE}
        if blank(row["title"]) or blank(row["category"]):
            return "missing_field"
        if row["category"] not in CATEGORIES:
            return "bad_category"
        return None if row["status"] in (None, *VIDEO_STATUSES) else "bad_status"
    if kind == "publish" and blank(state[target].get("video_url")) and blank(state[target].get("r2_key")):
        return "no_source"
    return None


def replay(root, kinds=("upload", "create", "patch", "publish", "delete"), full=False, outcomes=None):
    """The final catalog; ``outcomes`` (a list) receives what became of each request."""
    con = duckdb.connect()
    vids = con.execute(f"SELECT * FROM read_parquet('{root}/videos.parquet')").fetchdf().to_dict("records")
    admins = con.execute(f"SELECT id, role FROM read_parquet('{root}/admins.parquet')").fetchall()
    reqs = con.execute(
        f"SELECT DISTINCT ON (seq) seq, ts, actor_id, kind, target_id, body FROM read_parquet('{root}/change_requests.parquet') "
        f"WHERE kind IN ({', '.join(repr(k) for k in kinds)}) ORDER BY seq"
    ).fetchall()
    can_delete = {i for i, r in admins if r in ("admin", "super_admin")}

    def clean(v):
        return None if v is None or v != v else v

    state = {v["id"]: {k: clean(x) for k, x in v.items()} for v in vids}
    created = []
    for seq, ts, actor, kind, target, raw in reqs:
        b = body_of(raw)
        reason = refusal(kind, b, target, actor in can_delete, state)
        if outcomes is not None:
            outcomes.append((seq, kind, reason or "accepted"))
        if reason:
            continue
        if kind == "upload":
            f = {snake(k): text(v) for k, v in b.items()}
            created.append((f"seq:{seq}", f["title"], f["category"], f.get("status") or "draft", None, ts))
        elif kind == "create":
            created.append((f"seq:{seq}", text(b["title"]), text(b["category"]), "draft", None, ts))
        elif kind == "patch":
            state[target] |= {k: text(v) for k, v in b.items() if k in PATCHABLE} | {"updated_at": ts}
        elif kind == "publish":
            state[target] |= {"status": "published", "published_at": ts}
        else:
            del state[target]
    if full:
        return state
    out = [(i, v["title"], v["category"], v["status"], v["published_at"], v["updated_at"]) for i, v in state.items()]
    return out + created


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patch_videos_equals_ordered_replay(spark, data_dir, scale):
    from reelpulse.operators.catalog_changes import PATCH_FIELDS, patch_videos

    root = f"{data_dir}/{scale}"
    c = Catalog(spark, root)
    got = patch_videos(c.videos, c.change_requests)["outcome"]
    state = replay(root, kinds=("patch",), full=True)
    types = {f.name: f.dataType.simpleString() for f in got.schema.fields}

    def typed(name, v):
        if v is None:
            return None
        if types[name] == "bigint":
            return int(v)
        if types[name] == "boolean":
            return v if isinstance(v, bool) else v == "true"
        return v

    want = [tuple([i] + [typed(f, row.get(f)) for f in PATCH_FIELDS] + [row["updated_at"]]) for i, row in state.items()]
    assert diff([tuple(r) for r in got.collect()], want, got.columns) == []


def staff_feed(spark):
    """Made-up staff requests: two videos are created, changed and one deleted; a stored one is changed too."""
    import datetime as dt

    from tests.test_operators_small import requests, table

    t0 = dt.datetime(2025, 1, 1)
    made = {n: spark.sql(f"SELECT md5(concat_ws('\\u0001', 'video', '{n}')) AS id").first().id for n in (1, 2)}
    rows = [
        ("create", None, {"title": "first", "category": "music", "video_url": "u"}),
        ("upload", None, {"title": "second", "category": "music", "video_r2key": "k"}),
        ("patch", made[1], {"title": "first, again"}),
        ("publish", made[1], {}),
        ("patch", "s", {"title": "early"}),
        ("patch", "s", {"title": "late"}),
        ("delete", made[2], {}),
        ("patch", made[2], {"title": "too late"}),
        ("delete", "s", {}),
    ]
    feed = [
        {"seq": n, "ts": t0 + dt.timedelta(minutes=n), "actor_id": "guest" if n == 9 else "boss", "kind": k, "target_id": t,
         "body": json.dumps(b)}
        for n, (k, t, b) in enumerate(rows, 1)
    ]
    videos = table(spark, "videos", [{"id": "s", "title": "old", "category": "music", "status": "draft", "video_url": "u"}])
    admins = table(spark, "admins", [{"id": "boss", "role": "admin"}, {"id": "guest", "role": "editor"}])
    return videos, admins, lambda seqs: requests(spark, [r for r in feed if r["seq"] in seqs]), made
