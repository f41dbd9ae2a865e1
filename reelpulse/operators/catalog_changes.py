"""Batch writes to the catalog and the staff tables, with audit rows.

Same conventions as the account writes: each operator takes snapshots and
the change-request log and returns a dict of DataFrames (new snapshots,
per-request outcomes, ``rejects`` with a reason and ``audit`` rows).
Ordering rules become aggregates: *first wins* is ``min(seq)`` per value,
*last wins* is ``max_by(value, seq)`` per key and field.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.functions.casing import snake_case
from reelpulse.functions.core import (
    asset_url,
    empty_to_null,
    json_list,
    like_ascii,
    new_id,
)
from reelpulse.operators.catalog import HOME_SHELVES, MY_LIST
from reelpulse.operators.quality import removal_report, validate_constraints
from reelpulse.schemas import ADMIN_ROLES, CATEGORIES, SCHEMAS, VIDEO_STATUSES
from reelpulse.session import checkpoint_root
from reelpulse.sources.requests import field, has_field, request_log, with_fields

AUDIT_COLUMNS = ["id", "admin_id", "action", "entity_type", "entity_id", "details", "ip_address", "created_at"]


def audit_rows(df: DataFrame, action: str, entity_type: str, entity_id: Column, details: Column, ip: Column | None = None) -> DataFrame:
    """One audit-log row per accepted request (``seq``, ``ts`` and ``actor_id`` are read from ``df``)."""
    return df.select(
        new_id("audit", F.lit(action), "seq").alias("id"),
        F.col("actor_id").alias("admin_id"),
        F.lit(action).alias("action"),
        F.lit(entity_type).alias("entity_type"),
        entity_id.cast("string").alias("entity_id"),
        details.alias("details"),
        (ip if ip is not None else F.lit(None)).cast("string").alias("ip_address"),
        F.col("ts").alias("created_at"),
    )


def _requests(change_requests: DataFrame, kind: str) -> DataFrame:
    return with_fields(request_log(change_requests, kind))


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == ""


def _reject(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNotNull()).select("seq", "kind", "target_id", "reason")


def _conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the table's columns and types; absent columns are null."""
    cols = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields]
    )


# ---------------------------------------------------------------- upload payloads

UPLOAD_FIELDS = [
    ("title", "title"), ("titleKm", "title_km"), ("description", "description"), ("category", "category"),
    ("language", "language"), ("ageRating", "age_rating"), ("orientation", "orientation"),
    ("videoR2Key", "video_r2_key"), ("thumbnailR2Key", "thumbnail_r2_key"),
]


def read_upload_payloads(change_requests: DataFrame) -> dict[str, DataFrame]:
    """Upload bodies as typed records; bodies that are not JSON objects go to ``rejects`` with the raw text."""
    r = _requests(change_requests, "upload")
    parsed = F.col("fields").isNotNull()
    tags_text = field("tags")
    tags = F.when(F.ltrim(tags_text).startswith("["), F.from_json(tags_text, "array<string>"))
    out = r.select(
        "seq", parsed.alias("parsed"),
        *[F.when(parsed, field(src)).alias(dst) for src, dst in UPLOAD_FIELDS],
        F.when(parsed, tags).alias("tags"),
        F.when(parsed, has_field("tags")).otherwise(F.lit(False)).alias("has_tags"),
        F.when(~parsed, F.col("body")).alias("raw"),
    )
    return {"records": out, "rejects": out.filter(~F.col("parsed")).select("seq", "raw")}


def _snake_entries(fields: str = "fields") -> Column:
    """Body entries with keys converted to snake_case (a list, so colliding keys cannot fail a map)."""
    return F.transform(F.map_entries(F.col(fields)), lambda e: F.struct(snake_case(e["key"]).alias("k"), e["value"].alias("v")))


def _entry(name: str) -> tuple[Column, Column]:
    """(present, value) of snake-cased key ``name`` in ``_entries``; the last occurrence wins."""
    hits = F.filter(F.col("_entries"), lambda e: e["k"] == name)
    return F.size(hits) > 0, F.try_element_at(hits, F.lit(-1))["v"]


def ingest_video_uploads(
    videos: DataFrame, change_requests: DataFrame, base_url: str
) -> dict[str, DataFrame]:
    """Turn upload requests into new draft catalog rows with defaults, media URLs and validation."""
    r = _requests(change_requests, "upload").withColumn("_entries", _snake_entries())
    has = {}
    val = {}
    for k in ["title", "category", "status", "language", "age_rating", "orientation", "aspect_ratio", "tags",
              "video_r2key", "r2_key", "thumbnail_r2key", "thumbnail_r2_key", "title_km", "description", "description_km",
              "subcategory", "section", "badge", "scheduled_at"]:
        has[k], val[k] = _entry(k)
    r2_key = F.coalesce(empty_to_null(val["video_r2key"]), empty_to_null(val["r2_key"]))
    thumb = F.coalesce(empty_to_null(val["thumbnail_r2key"]), empty_to_null(val["thumbnail_r2_key"]))
    r = r.select(
        "seq", "ts", "kind", "target_id", "actor_id", "fields",
        val["title"].alias("title"), val["category"].alias("category"), r2_key.alias("r2_key"),
        thumb.alias("r2_thumbnail_key"),
        F.coalesce(empty_to_null(val["status"]), F.lit("draft")).alias("status"),
        F.coalesce(empty_to_null(val["language"]), F.lit("km")).alias("language"),
        F.coalesce(empty_to_null(val["age_rating"]), F.lit("all")).alias("age_rating"),
        F.coalesce(empty_to_null(val["orientation"]), F.lit("portrait")).alias("orientation"),
        F.coalesce(empty_to_null(val["aspect_ratio"]), F.lit("9:16")).alias("aspect_ratio"),
        json_list(val["tags"]).alias("tags"),
        val["title_km"].alias("title_km"), val["description"].alias("description"),
        val["description_km"].alias("description_km"), val["subcategory"].alias("subcategory"),
        val["section"].alias("section"), val["badge"].alias("badge"),
        val["scheduled_at"].try_cast("timestamp_ntz").alias("scheduled_at"),
    )
    reason = (
        F.when(F.col("fields").isNull(), F.lit("malformed_body"))
        .when(_blank(F.col("title")), F.lit("missing_title"))
        .when(_blank(F.col("category")), F.lit("missing_category"))
        .when(F.col("r2_key").isNull(), F.lit("missing_r2_key"))
        .when(~F.col("category").isin(CATEGORIES), F.lit("invalid_category"))
    )
    r = r.withColumn("reason", reason).withColumn("_ok", F.col("reason").isNull())
    ok = F.col("_ok")
    video_id = new_id("video", "seq")
    outcome = r.select(
        "seq", ok.alias("accepted"), "reason",
        *[
            F.when(ok, c).alias(n)
            for n, c in [
                ("video_id", video_id), ("title", F.col("title")), ("category", F.col("category")),
                ("status", F.col("status")), ("language", F.col("language")), ("age_rating", F.col("age_rating")),
                ("orientation", F.col("orientation")), ("aspect_ratio", F.col("aspect_ratio")),
                ("r2_key", F.col("r2_key")), ("r2_thumbnail_key", F.col("r2_thumbnail_key")),
                ("video_url", asset_url("r2_key", base_url)), ("thumbnail_url", asset_url("r2_thumbnail_key", base_url)),
                ("tags", F.col("tags")), ("uploaded_by", F.col("actor_id")),
            ]
        ],
    )
    accepted = r.filter(ok)
    rows = accepted.select(
        video_id.alias("id"), "title", "title_km", "description", "description_km",
        asset_url("r2_thumbnail_key", base_url).alias("thumbnail_url"), asset_url("r2_key", base_url).alias("video_url"),
        "r2_key", "category", "subcategory", "section", "aspect_ratio", "orientation", "status", "badge",
        F.when(F.col("tags").isNotNull(), F.to_json("tags")).alias("tags"), "language", "age_rating",
        F.col("actor_id").alias("uploaded_by"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        F.lit(0).cast("bigint").alias("views"), F.lit(0).cast("bigint").alias("likes"),
        F.lit(0).cast("bigint").alias("shares"), F.lit(0).cast("bigint").alias("comments_count"),
        F.lit(False).alias("featured"), "r2_thumbnail_key", "scheduled_at",
    )
    new_rows = _conform(rows, "videos")
    audit = audit_rows(
        accepted, "video_upload", "video", video_id, F.to_json(F.struct("title", "category", "r2_key", "status"))
    )
    return {
        "outcome": outcome,
        "videos": videos.unionByName(new_rows),
        "new_videos": new_rows,
        "rejects": _reject(r),
        "audit": audit,
        "publishes": accepted.filter(F.col("status") == "published").select("seq"),
        "created": accepted.select("seq", "ts", video_id.alias("id"), "title", "category", "status"),
    }


def create_videos(videos: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Apply create requests: title and an allowed category required, status forced to draft, defaults filled."""
    r = _requests(change_requests, "create")
    dur = F.expr("try_cast(fields['duration'] as bigint)")
    r = r.select(
        "seq", "ts", "kind", "target_id", "actor_id", "fields",
        field("title").alias("title"), field("category").alias("category"),
        empty_to_null(field("description")).alias("description"),
        F.coalesce(dur, F.lit(0).cast("bigint")).alias("duration"),
        F.coalesce(json_list(field("tags")), F.array().cast("array<string>")).alias("tags"),
        F.coalesce(empty_to_null(field("language")), F.lit("km")).alias("language"),
        *[empty_to_null(field(c)).alias(c) for c in
          ["title_km", "description_km", "thumbnail_url", "preview_url", "video_url", "r2_key", "subcategory",
           "section", "badge", "age_rating"]],
    )
    reason = (
        F.when(F.col("fields").isNull(), F.lit("malformed_body"))
        .when(_blank(F.col("title")), F.lit("missing_title"))
        .when(_blank(F.col("category")), F.lit("missing_category"))
        .when(~F.col("category").isin(CATEGORIES), F.lit("invalid_category"))
    )
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    video_id = new_id("video", "seq")
    outcome = r.select(
        "seq", ok.alias("accepted"), "reason",
        *[
            F.when(ok, c).alias(n)
            for n, c in [
                ("video_id", video_id), ("title", F.col("title")), ("category", F.col("category")),
                ("description", F.col("description")), ("status", F.lit("draft")), ("duration", F.col("duration")),
                ("tags", F.col("tags")), ("language", F.col("language")), ("uploaded_by", F.col("actor_id")),
            ]
        ],
    )
    accepted = r.filter(ok)
    rows = accepted.select(
        video_id.alias("id"), "title", "title_km", "description", "description_km", "thumbnail_url", "preview_url",
        "video_url", "r2_key", "category", "subcategory", "section", "duration", "badge",
        F.to_json("tags").alias("tags"), "language", F.coalesce("age_rating", F.lit("all")).alias("age_rating"),
        F.lit("draft").alias("status"), F.col("actor_id").alias("uploaded_by"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        F.lit(0).cast("bigint").alias("views"), F.lit(0).cast("bigint").alias("likes"),
        F.lit(0).cast("bigint").alias("shares"), F.lit(0).cast("bigint").alias("comments_count"),
        F.lit(False).alias("featured"), F.lit("16:9").alias("aspect_ratio"), F.lit("landscape").alias("orientation"),
    )
    new_rows = _conform(rows, "videos")
    audit = audit_rows(accepted, "create", "video", video_id, F.to_json(F.struct("title", "category")))
    return {
        "outcome": outcome, "videos": videos.unionByName(new_rows), "new_videos": new_rows,
        "rejects": _reject(r), "audit": audit,
        "created": accepted.select("seq", "ts", video_id.alias("id"), "title", "category", F.lit("draft").alias("status")),
    }


# ---------------------------------------------------------------- patches

PATCH_FIELDS = [
    "title", "title_km", "description", "description_km", "thumbnail_url", "preview_url", "video_url", "r2_key",
    "category", "subcategory", "section", "duration", "badge", "tags", "language", "status", "featured",
    "featured_order", "age_rating",
]
_CHECKED = {
    "title": lambda c: ~_blank(c),
    "category": lambda c: F.coalesce(c.isin(CATEGORIES), F.lit(False)),
    "status": lambda c: F.coalesce(c.isin(VIDEO_STATUSES), F.lit(True)),  # a null status is allowed
}


def _patch_value(name: str) -> Column:
    v = field(name)
    if name in ("duration", "featured_order"):
        return F.expr(f"try_cast(fields['{name}'] as bigint)")
    if name == "featured":
        return F.expr("try_cast(fields['featured'] as boolean)")
    return v


def patch_videos(videos: DataFrame, change_requests: DataFrame, rounds: int = len(_CHECKED) + 1) -> dict[str, DataFrame]:
    """Apply partial updates: an absent field is kept, an explicit null clears it.

    A patch is refused when the video would be left with an empty title, or a
    category or status outside the allowed lists. Whether a patch leaves a
    field invalid depends on earlier accepted patches only for videos whose
    stored title, category or status is already invalid; for those, the
    first accepted patch that sets each such field is found by a short
    fixed-point iteration (at most one round per checked field), which is
    exactly the one-at-a-time outcome. Final values are the last accepted
    value per field (``max_by`` on ``seq``).
    """
    r = _requests(change_requests, "patch")
    cols = [F.col("seq"), F.col("ts"), F.col("kind"), F.col("target_id"), F.col("actor_id"), F.col("body")]
    for f in PATCH_FIELDS:
        cols += [has_field(f).alias(f"h_{f}"), _patch_value(f).alias(f"v_{f}")]
    r = r.select(*cols, F.col("fields").isNotNull().alias("_obj"))
    any_key = reduce(lambda a, b: a | b, [F.col(f"h_{f}") for f in PATCH_FIELDS])
    state = videos.select(
        F.col("id").alias("target_id"),
        *[(~_CHECKED[f](F.col(f))).alias(f"bad_{f}") for f in _CHECKED],
    )
    r = r.join(state.withColumn("_known", F.lit(True)), "target_id", "left")
    own_ok = reduce(
        lambda a, b: a & b, [(~F.col(f"h_{f}")) | _CHECKED[f](F.col(f"v_{f}")) for f in _CHECKED]
    )
    r = r.withColumn(
        "_base_reason",
        F.when(~F.col("_obj"), F.lit("malformed_body"))
        .when(~any_key, F.lit("no_allowed_field"))
        .when(F.col("_known").isNull(), F.lit("unknown_video"))
        .when(~own_ok, F.lit("invalid_value")),
    )
    # First accepted seq that sets each checked field, iterated to the fixed point.
    fixed = None
    for _ in range(rounds):
        cand = r if fixed is None else r.join(fixed, "target_id", "left")
        blocked = reduce(
            lambda a, b: a | b,
            [
                F.col(f"bad_{f}") & ~F.col(f"h_{f}")
                & (F.lit(True) if fixed is None else ~F.coalesce(F.col(f"t_{f}") < F.col("seq"), F.lit(False)))
                for f in _CHECKED
            ],
        )
        acc = cand.filter(F.col("_base_reason").isNull() & ~F.coalesce(blocked, F.lit(False)))
        fixed = acc.groupBy("target_id").agg(
            *[F.min(F.when(F.col(f"h_{f}"), F.col("seq"))).alias(f"t_{f}") for f in _CHECKED]
        )
    r = r.join(fixed, "target_id", "left")
    blocked = reduce(
        lambda a, b: a | b,
        [F.col(f"bad_{f}") & ~F.col(f"h_{f}") & ~F.coalesce(F.col(f"t_{f}") < F.col("seq"), F.lit(False)) for f in _CHECKED],
    )
    r = r.withColumn(
        "reason",
        F.coalesce(F.col("_base_reason"), F.when(F.coalesce(blocked, F.lit(False)), F.lit("leaves_invalid_row"))),
    )
    # The decided requests feed the snapshot, the outcome, the rejects and the audit rows: materialize once.
    checkpoint_root(r.sparkSession)
    r = r.checkpoint(eager=False)
    ok = r.filter(F.col("reason").isNull())
    last = ok.groupBy(F.col("target_id").alias("id")).agg(
        F.max_by("ts", "seq").alias("_updated"),
        *[F.max(F.col(f"h_{f}")).alias(f"_h_{f}") for f in PATCH_FIELDS],
        *[F.max_by(F.col(f"v_{f}"), F.when(F.col(f"h_{f}"), F.col("seq"))).alias(f"_v_{f}") for f in PATCH_FIELDS],
    )
    j = videos.join(last, "id", "left")
    sel = []
    for fld in SCHEMAS["videos"].fields:
        n = fld.name
        if n in PATCH_FIELDS:
            sel.append(F.when(F.coalesce(F.col(f"_h_{n}"), F.lit(False)), F.col(f"_v_{n}")).otherwise(F.col(n)).cast(fld.dataType).alias(n))
        elif n == "updated_at":
            sel.append(F.coalesce(F.col("_updated"), F.col(n)).alias(n))
        else:
            sel.append(F.col(n))
    new_videos = j.select(*sel)
    audit = audit_rows(ok, "update", "video", F.col("target_id"), F.col("body"))
    return {
        "outcome": new_videos.select("id", *PATCH_FIELDS, "updated_at"),
        "videos": new_videos,
        "rejects": _reject(r),
        "audit": audit,
    }


# ---------------------------------------------------------------- publish, delete, feature


def publish_videos(videos: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Publish videos that have a playable source; the last accepted request sets ``published_at``."""
    r = request_log(change_requests, "publish").select("seq", "ts", "kind", "target_id", "actor_id")
    v = videos.select(
        F.col("id").alias("target_id"), F.lit(True).alias("_known"),
        (~_blank(F.col("video_url")) | ~_blank(F.col("r2_key"))).alias("_playable"),
        _blank(F.col("thumbnail_url")).alias("_no_thumb"),
    )
    r = r.join(v, "target_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), F.lit("unknown_video")).when(~F.col("_playable"), F.lit("no_playable_source")),
    )
    ok = r.filter(F.col("reason").isNull())
    last = ok.groupBy(F.col("target_id").alias("id")).agg(F.max_by("ts", "seq").alias("_pub"))
    j = videos.join(last, "id", "left")
    now = F.col("_pub").isNotNull()
    new_videos = j.withColumn("status", F.when(now, F.lit("published")).otherwise(F.col("status"))).withColumn(
        "published_at", F.when(now, F.col("_pub")).otherwise(F.col("published_at"))
    ).withColumn("published_now", now)
    return {
        "outcome": new_videos.select("id", "status", "published_at", "updated_at", "published_now"),
        "videos": new_videos.drop("_pub", "published_now"),
        "rejects": _reject(r),
        "warnings": ok.filter(F.col("_no_thumb")).select("seq", "target_id", F.lit("missing_thumbnail").alias("warning")),
        "audit": audit_rows(ok, "publish", "video", F.col("target_id"), F.lit(None).cast("string")),
    }


def delete_videos(
    admins: DataFrame, videos: DataFrame, analytics: DataFrame, history: DataFrame, comments: DataFrame,
    change_requests: DataFrame,
) -> dict[str, DataFrame]:
    """Delete videos when the requester is an ``admin`` or ``super_admin``; cascade to analytics, history and comments."""
    r = request_log(change_requests, "delete").select("seq", "ts", "kind", "target_id", "actor_id")
    allowed = admins.filter(F.col("role").isin("admin", "super_admin")).select(
        F.col("id").alias("actor_id"), F.lit(True).alias("_allowed")
    )
    known = videos.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    r = r.join(allowed, "actor_id", "left").join(known, "target_id", "left").withColumn(
        "reason",
        F.when(F.col("_allowed").isNull(), F.lit("not_authorized")).when(F.col("_known").isNull(), F.lit("unknown_video")),
    )
    ok = r.filter(F.col("reason").isNull())
    gone = ok.select(F.col("target_id").alias("video_id")).distinct()
    new_videos = videos.join(gone.select(F.col("video_id").alias("id")), "id", "left_anti")
    new_analytics = analytics.join(gone, "video_id", "left_anti")
    new_history = history.join(gone, "video_id", "left_anti")
    new_comments = comments.join(gone, "video_id", "left_anti")
    report = removal_report([
        ("videos", videos, new_videos), ("video_analytics", analytics, new_analytics),
        ("watch_history", history, new_history), ("comments", comments, new_comments),
    ])
    return {
        "report": report, "videos": new_videos, "video_analytics": new_analytics, "watch_history": new_history,
        "comments": new_comments, "rejects": _reject(r),
        "audit": audit_rows(ok, "delete", "video", F.col("target_id"), F.lit(None).cast("string")),
    }


def upsert_featured(featured: DataFrame | None, videos: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Placements from feature requests; the latest request replaces the whole (video, section) row."""
    r = _requests(change_requests, "feature").select(
        "seq", "ts", "kind", "target_id", "actor_id", field("video_id").alias("video_id"),
        field("section_key").alias("section_key"),
        F.expr("try_cast(fields['display_order'] as bigint)").alias("display_order"),
    )
    known = videos.select(F.col("id").alias("video_id"), F.lit(True).alias("_known"))
    r = r.join(known, "video_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit("unknown_video"))
    )
    ok = r.filter(F.col("reason").isNull())
    latest = ok.groupBy("video_id", "section_key").agg(
        F.max_by(
            F.struct(
                new_id("featured", "seq").alias("id"),
                F.coalesce("display_order", F.lit(0).cast("bigint")).alias("display_order"),
                F.lit(None).cast("timestamp_ntz").alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date"),
                F.lit(True).alias("is_active"), F.col("actor_id").alias("created_by"), F.col("ts").alias("created_at"),
            ),
            "seq",
        ).alias("f")
    ).select("video_id", "section_key", "f.*")
    placements = _conform(latest, "featured_content")
    if featured is not None:
        placements = featured.join(latest.select("video_id", "section_key"), ["video_id", "section_key"], "left_anti").unionByName(
            placements
        )
    return {
        "outcome": placements.select(
            "video_id", "section_key", "display_order", "is_active", "start_date", "end_date", "created_by", "created_at"
        ),
        "featured_content": placements,
        "rejects": _reject(r),
    }


# ---------------------------------------------------------------- staff


def record_admin_logins(admins: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Each active admin's ``last_login`` becomes the latest successful login in the log."""
    r = _requests(change_requests, "login").filter(F.lower(field("success")) == "true").select(
        "seq", "ts", "target_id", "actor_id", field("ip").alias("ip")
    )
    active = admins.filter(F.col("is_active")).select(F.col("id").alias("target_id"))
    ok = r.join(active, "target_id", "left_semi")
    latest = ok.groupBy(F.col("target_id").alias("id")).agg(F.max("ts").alias("_login"))
    j = admins.join(latest, "id", "left")
    new_admins = j.withColumn("updated", F.col("_login").isNotNull()).withColumn(
        "last_login", F.coalesce("_login", "last_login")
    )
    audit = audit_rows(
        ok.withColumn("actor_id", F.col("target_id")), "login", "admin", F.col("target_id"), F.lit(None).cast("string"),
        F.coalesce(F.col("ip"), F.lit("unknown")),
    )
    return {
        "outcome": new_admins.select("id", "last_login", "updated"),
        "admins": new_admins.drop("_login", "updated"),
        "audit": audit,
    }


def register_admins(admins: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Staff accounts created by a super admin; role defaults to ``editor``; emails unique case-sensitively."""
    r = _requests(change_requests, "register_admin").select(
        "seq", "ts", "kind", "target_id", "actor_id", field("email").alias("email"), field("name").alias("name"),
        field("password_hash").alias("password_hash"), field("role").alias("_role"),
    )
    supers = admins.filter(F.col("role") == "super_admin").select(F.col("id").alias("actor_id"), F.lit(True).alias("_super"))
    taken = admins.select("email").distinct().withColumn("_taken", F.lit(True))
    r = r.join(supers, "actor_id", "left").join(taken, "email", "left")
    r = r.withColumn(
        "reason",
        F.when(F.col("_super").isNull(), F.lit("not_authorized"))
        .when(_blank(F.col("email")) | _blank(F.col("name")) | _blank(F.col("password_hash")), F.lit("missing_field"))
        .when(F.col("_role").isNotNull() & ~F.col("_role").isin(ADMIN_ROLES), F.lit("invalid_role"))
        .when(F.coalesce(F.col("_taken"), F.lit(False)), F.lit("email_taken")),
    )
    first = r.filter(F.col("reason").isNull()).groupBy("email").agg(F.min("seq").alias("_first"))
    r = r.join(first, "email", "left").withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.col("seq") != F.col("_first")), F.lit("email_taken")).otherwise(F.col("reason")),
    )
    ok = F.col("reason").isNull()
    role = F.coalesce(F.col("_role"), F.lit("editor"))
    outcome = r.select(
        "seq", ok.alias("accepted"), "reason", F.when(ok, F.col("email")).alias("email"),
        F.when(ok, F.col("name")).alias("name"), F.when(ok, role).alias("role"), F.when(ok, F.lit(True)).alias("is_active"),
    )
    accepted = r.filter(ok)
    new_rows = accepted.select(
        new_id("admin", "seq").alias("id"), "email", "password_hash", "name", role.alias("role"),
        F.lit(True).alias("is_active"), F.lit(None).cast("timestamp_ntz").alias("last_login"), F.col("ts").alias("created_at"),
    )
    return {
        "outcome": outcome,
        "admins": admins.unionByName(new_rows),
        "rejects": _reject(r),
        "audit": audit_rows(accepted, "create_admin", "admin", new_id("admin", "seq"), F.to_json(F.struct("email", "name", role.alias("role")))),
    }


# ---------------------------------------------------------------- migrations


def backfill_orientation(videos: DataFrame) -> dict[str, DataFrame]:
    """Rows missing aspect ratio or orientation get both set to ``16:9`` and ``landscape``."""
    missing = F.col("aspect_ratio").isNull() | F.col("orientation").isNull()
    new = videos.withColumns(
        {
            "aspect_ratio": F.when(missing, F.lit("16:9")).otherwise(F.col("aspect_ratio")),
            "orientation": F.when(missing, F.lit("landscape")).otherwise(F.col("orientation")),
        }
    )
    outcome = videos.select("id", missing.alias("changed")).join(new.select("id", "aspect_ratio", "orientation"), "id")
    return {"outcome": outcome.select("id", "aspect_ratio", "orientation", "changed"), "videos": new}


def reload_catalog(
    videos: DataFrame, analytics: DataFrame, history: DataFrame, comments: DataFrame,
    inserts: DataFrame | None = None, marker: str = "test",
) -> dict[str, DataFrame]:
    """Remove videos whose raw tags contain ``marker`` (A–Z folded) with their dependent rows, then append ``inserts``.

    Inserted rows are checked against the store's rules; violations are
    returned, not silently written.
    """
    hit = F.coalesce(like_ascii("tags", marker), F.lit(False))
    gone = videos.filter(hit).select(F.col("id").alias("video_id"))
    new_videos = videos.filter(~hit)
    new_analytics = analytics.join(gone, "video_id", "left_anti")
    new_history = history.join(gone, "video_id", "left_anti")
    new_comments = comments.join(gone, "video_id", "left_anti")
    violations = None
    if inserts is not None:
        ins = _conform(inserts, "videos")
        violations = validate_constraints({"videos": ins})
        new_videos = new_videos.unionByName(ins)
    report = removal_report([
        ("videos", videos, new_videos), ("video_analytics", analytics, new_analytics),
        ("watch_history", history, new_history), ("comments", comments, new_comments),
    ])
    out = {
        "report": report, "videos": new_videos, "video_analytics": new_analytics,
        "watch_history": new_history, "comments": new_comments,
    }
    if violations is not None:
        out["violations"] = violations
    return out



# ---------------------------------------------------------------- one ordered pass over all staff requests

STAFF_KINDS = ["upload", "create", "patch", "publish", "delete"]


def _patch_requests(r: DataFrame) -> DataFrame:
    cols = [F.col("seq"), F.col("ts"), F.col("kind"), F.col("target_id"), F.col("actor_id"), F.col("body")]
    for f in PATCH_FIELDS:
        cols += [has_field(f).alias(f"h_{f}"), _patch_value(f).alias(f"v_{f}")]
    return r.select(*cols, F.col("fields").isNotNull().alias("_obj"))


def apply_catalog_changes(
    videos: DataFrame, admins: DataFrame, change_requests: DataFrame, base_url: str
) -> dict[str, DataFrame]:
    """Apply uploads, creates, patches, publishes and deletes as one pass in ``seq`` order.

    Each video, stored or created by an upload or create request, evolves on
    its own:

    * a created video exists from its creating request on, under the id that
      request gives it; earlier requests for it are refused as unknown;
    * it dies at its first delete by an ``admin`` or ``super_admin``; later
      requests for it are refused as unknown;
    * a patch is accepted while the video lives, under the rules of
      :func:`patch_videos`, where an earlier accepted publish also counts as
      setting a valid status;
    * a publish is accepted while the video lives and has a non-empty
      ``video_url`` or ``r2_key`` *as of its seq* (stored values replaced by
      earlier accepted patches);
    * the final row takes the last accepted value per field; ``status`` is
      the last of patched statuses and publishes; ``published_at`` the last
      accepted publish; ``updated_at`` the last accepted patch.

    Whether a request is accepted depends on earlier acceptances only through
    the first time each invalid stored field is set, so iterating until
    nothing changes reproduces the one-at-a-time outcome exactly.

    Returns ``videos`` (the surviving rows, created ones included),
    ``created`` (``id`` and creating ``seq`` of each accepted new video),
    ``deleted`` (ids), ``outcomes`` (one row per request: ``seq`` and the
    ``reason`` it was refused, null when accepted), ``titles`` (every title a
    video had, from which ``seq`` on; -1 for the stored one) and ``lives`` (the
    ``birth`` and ``death`` of each video as ``seq``, null for none).
    """
    reqs = request_log(change_requests, STAFF_KINDS)
    checkpoint_root(videos.sparkSession)
    ups, crs = ingest_video_uploads(videos.limit(0), reqs, base_url), create_videos(videos.limit(0), reqs)
    created = ups["created"].unionByName(crs["created"]).select("id", "seq").checkpoint(eager=True)
    fresh = ups["new_videos"].unionByName(crs["new_videos"]).checkpoint(eager=True)
    videos = videos.unionByName(fresh)
    birth = created.select(F.col("id").alias("target_id"), F.col("seq").alias("_birth"))

    state = videos.select(
        F.col("id").alias("target_id"), F.lit(True).alias("_known"),
        *[(~_CHECKED[f](F.col(f))).alias(f"bad_{f}") for f in _CHECKED],
        _blank(F.col("category")).alias("s_no_category"),
        F.col("video_url").alias("s_video_url"), F.col("r2_key").alias("s_r2_key"), F.col("title").alias("s_title"),
    ).join(birth, "target_id", "left")
    allowed = admins.filter(F.col("role").isin("admin", "super_admin")).select(
        F.col("id").alias("actor_id"), F.lit(True).alias("_allowed")
    )
    born = F.col("_birth").isNull() | (F.col("seq") > F.col("_birth"))
    deletes = reqs.filter(F.col("kind") == "delete").select("seq", "target_id", "actor_id").join(
        state.select("target_id", "_known", "_birth"), "target_id", "left"
    ).join(allowed, "actor_id", "left")
    death = deletes.filter(F.col("_known") & F.col("_allowed") & born).groupBy("target_id").agg(F.min("seq").alias("_death"))
    deletes = deletes.join(death, "target_id", "left").withColumn(
        "reason",
        F.when(F.col("_allowed").isNull(), F.lit("forbidden"))
        .when(F.col("_death").isNull() | (F.col("seq") != F.col("_death")), F.lit("unknown_video")),
    )

    def alive(df: DataFrame) -> DataFrame:
        return df.join(state, "target_id", "left").join(death, "target_id", "left").withColumn(
            "_alive", F.coalesce(F.col("_known"), F.lit(False)) & born & (F.col("_death").isNull() | (F.col("seq") < F.col("_death")))
        )

    patches = alive(_patch_requests(with_fields(reqs.filter(F.col("kind") == "patch"))))
    any_key = reduce(lambda a, b: a | b, [F.col(f"h_{f}") for f in PATCH_FIELDS])
    patches = patches.withColumn(
        "_base_reason",
        F.when(~F.col("_obj"), F.lit("malformed_body"))
        .when(~any_key, F.lit("no_allowed_field"))
        .when(~F.col("_alive"), F.lit("unknown_video")),
    )
    pubs = alive(reqs.filter(F.col("kind") == "publish").select("seq", "ts", "kind", "target_id", "actor_id"))

    def left_invalid(f: str, fixed: DataFrame | None) -> F.Column:
        """Whether the row would keep or get an invalid ``f``; ``fixed`` tells when a stored one was first replaced."""
        stored = F.col(f"bad_{f}")
        if fixed is not None:
            stored = stored & ~F.coalesce(F.col(f"t_{f}") < F.col("seq"), F.lit(False))
        return F.when(F.col(f"h_{f}"), ~_CHECKED[f](F.col(f"v_{f}"))).otherwise(stored)

    def decide(patches: DataFrame, pubs: DataFrame, fixed: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        p = patches if fixed is None else patches.join(fixed, "target_id", "left")
        no_category = F.when(F.col("h_category"), _blank(F.col("v_category"))).otherwise(F.col("s_no_category"))
        bad_category = left_invalid("category", fixed)
        row_reason = (
            F.when(left_invalid("title", fixed) | (bad_category & no_category), F.lit("missing_field"))
            .when(bad_category, F.lit("bad_category"))
            .when(left_invalid("status", fixed), F.lit("bad_status"))
        )
        p = p.withColumn("reason", F.coalesce(F.col("_base_reason"), row_reason))
        ok = p.filter(F.col("reason").isNull())
        # Playability of each publish as of its seq: the last accepted value of video_url and r2_key before it.
        setters = ok.select(
            "target_id", "seq", F.lit(False).alias("_pub"),
            F.when(F.col("h_video_url"), F.struct(F.col("v_video_url").alias("v"))).alias("_url"),
            F.when(F.col("h_r2_key"), F.struct(F.col("v_r2_key").alias("v"))).alias("_key"),
        )
        probes = pubs.filter(F.col("_alive")).select(
            "target_id", "seq", F.lit(True).alias("_pub"),
            F.lit(None).cast("struct<v:string>").alias("_url"), F.lit(None).cast("struct<v:string>").alias("_key"),
        )
        w = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        asof = setters.unionByName(probes).select(
            "target_id", "seq", "_pub",
            F.last("_url", ignorenulls=True).over(w).alias("_url_then"),
            F.last("_key", ignorenulls=True).over(w).alias("_key_then"),
        ).filter("_pub").drop("_pub")
        pb = pubs.join(asof, ["target_id", "seq"], "left").withColumn(
            "reason",
            F.when(~F.col("_alive"), F.lit("unknown_video")).when(
                ~(
                    ~_blank(F.when(F.col("_url_then").isNotNull(), F.col("_url_then.v")).otherwise(F.col("s_video_url")))
                    | ~_blank(F.when(F.col("_key_then").isNotNull(), F.col("_key_then.v")).otherwise(F.col("s_r2_key")))
                ),
                F.lit("no_source"),
            ),
        )
        return p, pb

    # Only videos with an invalid stored title, category or status need the iteration; for every other
    # video no acceptance depends on when a field was first set.
    any_bad = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"bad_{f}"), F.lit(False)) for f in _CHECKED])
    # Requests are parsed and matched to their video once; the rounds below reuse the result.
    patches, pubs = patches.checkpoint(eager=True), pubs.checkpoint(eager=True)
    bad_patches, bad_pubs = patches.filter(any_bad), pubs.filter(any_bad)
    fixed = None
    while not bad_patches.isEmpty():
        p, pb = decide(bad_patches, bad_pubs, fixed)
        ok_p = p.filter(F.col("reason").isNull())
        ok_pub = pb.filter(F.col("reason").isNull())
        status_setters = ok_p.filter(F.col("h_status")).select("target_id", "seq").unionByName(
            ok_pub.select("target_id", "seq")
        )
        new_fixed = (
            ok_p.groupBy("target_id")
            .agg(*[F.min(F.when(F.col(f"h_{f}"), F.col("seq"))).alias(f"t_{f}") for f in _CHECKED if f != "status"])
            .join(status_setters.groupBy("target_id").agg(F.min("seq").alias("t_status")), "target_id", "full_outer")
            .select("target_id", *[f"t_{f}" for f in _CHECKED])
        )
        # One small row per affected video; materialized so each round's plan does not repeat earlier rounds.
        new_fixed = new_fixed.checkpoint(eager=True)
        if fixed is not None and new_fixed.exceptAll(fixed).isEmpty() and fixed.exceptAll(new_fixed).isEmpty():
            break
        fixed = new_fixed
    p, pb = decide(patches, pubs, fixed)
    p, pb = p.checkpoint(eager=False), pb.checkpoint(eager=False)
    ok_p = p.filter(F.col("reason").isNull())
    ok_pub = pb.filter(F.col("reason").isNull())

    last = ok_p.groupBy(F.col("target_id").alias("id")).agg(
        F.max_by("ts", "seq").alias("_updated"),
        *[F.max(F.col(f"h_{f}")).alias(f"_h_{f}") for f in PATCH_FIELDS],
        *[F.max_by(F.col(f"v_{f}"), F.when(F.col(f"h_{f}"), F.col("seq"))).alias(f"_v_{f}") for f in PATCH_FIELDS],
        F.max(F.when(F.col("h_status"), F.col("seq"))).alias("_status_seq"),
    )
    published = ok_pub.groupBy(F.col("target_id").alias("id")).agg(
        F.max("seq").alias("_pub_seq"), F.max_by("ts", "seq").alias("_pub_ts")
    )
    gone = death.select(F.col("target_id").alias("id"))
    j = videos.join(gone, "id", "left_anti").join(last, "id", "left").join(published, "id", "left")
    sel = []
    for fld in SCHEMAS["videos"].fields:
        n = fld.name
        if n == "status":
            patched = F.when(F.coalesce(F.col("_h_status"), F.lit(False)), F.col("_v_status")).otherwise(F.col("status"))
            pub_later = F.col("_pub_seq").isNotNull() & (F.col("_status_seq").isNull() | (F.col("_pub_seq") > F.col("_status_seq")))
            sel.append(F.when(pub_later, F.lit("published")).otherwise(patched).alias(n))
        elif n == "published_at":
            sel.append(F.coalesce(F.col("_pub_ts"), F.col(n)).alias(n))
        elif n in PATCH_FIELDS:
            sel.append(F.when(F.coalesce(F.col(f"_h_{n}"), F.lit(False)), F.col(f"_v_{n}")).otherwise(F.col(n)).cast(fld.dataType).alias(n))
        elif n == "updated_at":
            sel.append(F.coalesce(F.col("_updated"), F.col(n)).alias(n))
        else:
            sel.append(F.col(n))
    kept = j.select(*sel)
    made = ups["outcome"].unionByName(crs["outcome"], allowMissingColumns=True).select(
        "seq",
        F.when(F.col("reason").startswith("missing_"), F.lit("missing_field"))
        .when(F.col("reason") == "invalid_category", F.lit("bad_category"))
        .otherwise(F.col("reason")).alias("reason"),
    )
    outcomes = reduce(DataFrame.unionByName, [made, *(df.select("seq", "reason") for df in (p, pb, deletes))])
    titles = state.select(F.col("target_id").alias("id"), F.coalesce("_birth", F.lit(-1)).alias("seq"), "s_title").unionByName(
        ok_p.filter("h_title").select(F.col("target_id").alias("id"), "seq", F.col("v_title").alias("s_title"))
    )
    lives = state.join(death, "target_id", "left").select(F.col("target_id").alias("id"), F.col("_birth").alias("birth"), F.col("_death").alias("death"))
    return {
        "videos": kept, "created": created, "deleted": gone, "outcomes": outcomes,
        "titles": titles.withColumnRenamed("s_title", "title"), "lives": lives,
    }


# ---------------------------------------------------------------- seeding and the audit log


def seed_rows(table: DataFrame, rows: DataFrame, unique_keys: list[list[str]], order: list[str] | None = None) -> DataFrame:
    """``table`` plus those ``rows`` that collide on no unique key with a row already there, earlier ones of ``rows`` included.

    Rows are taken in ascending ``order`` (all columns unless given). Each round
    accepts the rows that come first for all of their keys and drops those
    that collide with them, which gives what one row after the other would.
    A key with a null part collides with nothing. A table without a natural key
    (empty ``unique_keys``) simply gets every row again, so seeding it twice duplicates its rows.
    """
    checkpoint_root(table.sparkSession)

    def whole(key: list[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])

    def without(new: DataFrame, there: DataFrame) -> DataFrame:
        for key in unique_keys:
            new = new.join(there.filter(whole(key)).select(*key).distinct(), key, "left_anti")
        return new.select(*table.columns)

    place = F.struct(*(order or table.columns))
    left = without(rows, table)
    while unique_keys:
        left = left.checkpoint(eager=True)
        if left.isEmpty():
            break
        first = left
        for i, key in enumerate(unique_keys):
            ahead = F.row_number().over(Window.partitionBy(*key).orderBy(place)) == 1
            first = first.withColumn(f"_first{i}", ~whole(key) | ahead)
        first = first.filter(reduce(lambda a, b: a & b, [F.col(f"_first{i}") for i in range(len(unique_keys))])).select(*table.columns)
        first = first.checkpoint(eager=True)
        table = table.unionByName(first)
        free = reduce(lambda a, b: a & b, [~whole(key) for key in unique_keys])
        left = without(left.filter(~free), first)
    return table if unique_keys else table.unionByName(left)


# The lookup's first categories, in the order of the site's menu: name and slug.
DEFAULT_CATEGORIES = [
    ("Home", "home"), ("Politics", "politics"), ("World", "world"), ("Music", "music"), ("Cars & Motos", "cars-motos"),
    ("Sports", "sports"), ("Travel", "travel"), ("Made in Cambodia", "made-in-cambodia"), ("Latest", "latest"), ("Events", "events"),
]


def seed_categories(videos: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """The category lookup with the default categories and those that the catalog uses beyond them.

    Names and slugs are unique; a category whose name or slug is taken is
    skipped. ``categories`` is the lookup so far (none: it starts empty).
    """
    spark = videos.sparkSession
    schema = "id string, slug string, name string, nav_order bigint, from_catalog boolean"
    table = categories if categories is not None else spark.createDataFrame([], schema)
    menu = spark.createDataFrame([(s, n, i, False) for i, (n, s) in enumerate(DEFAULT_CATEGORIES, 1)], schema.split(", ", 1)[1])
    used = videos.select(F.col("category").alias("name")).dropna().distinct().select(
        F.translate("name", "_", "-").alias("slug"), "name", F.lit(None).cast("bigint").alias("nav_order"), F.lit(True).alias("from_catalog")
    )
    for rows in (menu, used):
        table = seed_rows(table, rows.withColumn("id", new_id("category", "slug")), [["name"], ["slug"]], ["name"])
    return table


def seed_sections(spark: SparkSession, sections: DataFrame | None = None) -> DataFrame:
    """The home-page sections in page order, unique by section key; ``sections`` is the lookup so far."""
    schema = "id string, section_key string, display_order bigint"
    table = sections if sections is not None else spark.createDataFrame([], schema)
    keys = [s.key for s in HOME_SHELVES] + [MY_LIST]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys, 1)], "section_key string, display_order bigint")
    return seed_rows(table, rows.withColumn("id", new_id("section", "section_key")), [["section_key"]], ["display_order"])


def publish_due_videos(videos: DataFrame, change_requests: DataFrame, base_url: str, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Publish scheduled videos whose time has come, newly uploaded ones included.

    A video waits if it has no time or a later one (``not_due``) or nothing to
    play (``no_source``). Those published get ``as_of`` as their publish time, so a second run finds none.
    """
    ups = ingest_video_uploads(videos.limit(0), change_requests, base_url)
    made = ups["created"].select("id", "seq")
    rows = videos.unionByName(ups["new_videos"]).join(made, "id", "left")
    now = F.lit(as_of).cast("timestamp_ntz")
    outcome = F.when(
        F.col("status") == "scheduled",
        F.when(F.col("scheduled_at").isNull() | (F.col("scheduled_at") > now), "not_due")
        .when(_blank(F.col("video_url")) & _blank(F.col("r2_key")), "no_source")
        .otherwise("published"),
    )
    due = F.coalesce(F.col("outcome") == "published", F.lit(False))
    checkpoint_root(videos.sparkSession)
    rows = rows.withColumn("outcome", outcome).withColumns({
        "status": F.when(due, F.lit("published")).otherwise(F.col("status")),
        "published_at": F.when(due, now).otherwise(F.col("published_at")),
    }).checkpoint(eager=False)
    ref = F.coalesce(F.concat(F.lit("seq:"), F.col("seq").cast("string")), "id")
    return {
        "outcome": rows.filter("outcome IS NOT NULL").select(ref.alias("video_ref"), "scheduled_at", "outcome", "status", "published_at"),
        "videos": rows.select(*videos.columns),
        "publishes": rows.filter(F.col("outcome") == "published").select("id"),
    }


def append_audit(audit: DataFrame, log_path: str) -> None:
    """Append audit rows to the shared audit log (Parquet, partitioned by the day of the action)."""
    (
        audit.select(*AUDIT_COLUMNS).withColumn("day", F.to_date("created_at"))
        .write.mode("append").partitionBy("day").parquet(log_path)
    )
