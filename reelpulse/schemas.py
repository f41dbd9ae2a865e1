"""Declared schemas and store rules of the video service's tables.

Every table is read with an explicit ``StructType`` (no inference), so a
missing or retyped column fails at the scan instead of deep inside a job.
The rule registry (required columns, allowed values, keys, foreign keys) is
what the quality and maintenance operators enforce.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()
PCT = T.DecimalType(5, 2)
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "admins": _struct(
        ("id", S), ("email", S), ("password_hash", S), ("name", S), ("role", S),
        ("is_active", B), ("last_login", TS), ("created_at", TS),
    ),
    "users": _struct(
        ("id", S), ("email", S), ("password_hash", S), ("created_at", TS),
        ("phone_number", S), ("display_name", S), ("oauth_provider", S), ("avatar_url", S),
    ),
    "profiles": _struct(
        ("id", S), ("user_id", S), ("profile_index", L), ("name", S), ("img", S),
        ("is_profile", B), ("created_at", TS),
    ),
    "videos": _struct(
        ("id", S), ("title", S), ("title_km", S), ("description", S), ("description_km", S),
        ("thumbnail_url", S), ("preview_url", S), ("video_url", S), ("r2_key", S),
        ("category", S), ("subcategory", S), ("section", S), ("duration", L), ("file_size", L),
        ("resolution", S), ("aspect_ratio", S), ("orientation", S), ("views", L), ("likes", L),
        ("shares", L), ("comments_count", L), ("status", S), ("featured", B),
        ("featured_order", L), ("badge", S), ("tags", S), ("language", S), ("subtitles", S),
        ("age_rating", S), ("uploaded_by", S), ("published_at", TS), ("scheduled_at", TS),
        ("created_at", TS), ("updated_at", TS), ("is_original", B), ("r2_thumbnail_key", S),
    ),
    "watch_history": _struct(
        ("id", S), ("user_id", S), ("profile_id", S), ("video_id", S), ("watch_position", L),
        ("total_duration", L), ("completion_percentage", PCT), ("last_watched", TS),
    ),
    "watchlist": _struct(
        ("id", S), ("profile_id", S), ("movie_id", L), ("title", S), ("poster_path", S),
        ("backdrop_path", S), ("media_type", S), ("added_at", TS),
    ),
    "comments": _struct(
        ("id", S), ("video_id", S), ("user_id", S), ("profile_id", S), ("content", S),
        ("likes", L), ("is_pinned", B), ("is_hidden", B), ("created_at", TS),
    ),
    "video_analytics": _struct(
        ("id", S), ("video_id", S), ("date", D), ("views", L), ("unique_viewers", L),
        ("watch_time", L), ("avg_watch_duration", L), ("completion_rate", PCT), ("likes", L),
        ("shares", L), ("region", S), ("device_type", S),
    ),
    "playback_events": _struct(
        ("event_id", L), ("ts", TS), ("user_id", S), ("profile_id", S), ("video_id", S),
        ("region", S), ("device_type", S), ("watch_seconds", L), ("position", L),
        ("duration", L), ("completion", PCT), ("liked", B), ("shared", B), ("received_at", TS),
    ),
    "live_events": _struct(
        ("id", S), ("title", S), ("title_km", S), ("description", S), ("description_km", S),
        ("banner_url", S), ("thumbnail_url", S), ("event_date", TS), ("event_end_date", TS),
        ("location", S), ("event_type", S), ("ticket_url", S), ("stream_url", S),
        ("max_capacity", L), ("current_bookings", L), ("price", MONEY), ("status", S),
        ("featured", B), ("created_by", S), ("created_at", TS),
    ),
    "asset_objects": _struct(
        ("key", S), ("size", L), ("uploaded", TS), ("content_type", S), ("etag", S),
    ),
    "change_requests": _struct(
        ("seq", L), ("ts", TS), ("actor_id", S), ("kind", S), ("target_id", S), ("body", S),
    ),
    "featured_content": _struct(
        ("id", S), ("video_id", S), ("section_key", S), ("display_order", L),
        ("start_date", TS), ("end_date", TS), ("is_active", B), ("created_by", S),
        ("created_at", TS),
    ),
    "admin_logs": _struct(
        ("id", S), ("admin_id", S), ("action", S), ("entity_type", S), ("entity_id", S),
        ("details", S), ("ip_address", S), ("created_at", TS),
    ),
}

# Allowed values of the store's CHECK constraints, in declaration order.
CATEGORIES = [
    "politics", "world", "music", "cars_motos", "sports", "travel", "made_in_cambodia",
    "latest", "events", "comedy", "originals", "community", "education",
]
VIDEO_STATUSES = ["draft", "published", "scheduled", "archived", "processing"]
ORIENTATIONS = ["landscape", "portrait", "square"]
ADMIN_ROLES = ["super_admin", "admin", "editor", "moderator"]
MEDIA_TYPES = ["movie", "tv"]
EVENT_TYPES = ["concert", "festival", "live_show", "premiere", "conference", "sports"]
EVENT_STATUSES = ["upcoming", "live", "completed", "cancelled"]

# Columns declared NOT NULL (besides the primary key ``id``).
NOT_NULL: dict[str, list[str]] = {
    "users": ["password_hash"],
    "profiles": ["user_id", "profile_index", "name", "img"],
    "watchlist": ["profile_id", "movie_id", "title"],
    "admins": ["email", "password_hash", "name"],
    "videos": ["title", "category", "uploaded_by"],
    "watch_history": ["user_id", "profile_id", "video_id"],
    "comments": ["video_id", "user_id", "profile_id", "content"],
    "video_analytics": ["video_id", "date"],
    "live_events": ["title", "event_date", "created_by"],
}

# CHECK constraints: (table, column, allowed values). A null passes.
CHECKS: list[tuple[str, str, list[str]]] = [
    ("videos", "category", CATEGORIES),
    ("videos", "status", VIDEO_STATUSES),
    ("videos", "orientation", ORIENTATIONS),
    ("admins", "role", ADMIN_ROLES),
    ("watchlist", "media_type", MEDIA_TYPES),
    ("live_events", "event_type", EVENT_TYPES),
    ("live_events", "status", EVENT_STATUSES),
]

# UNIQUE keys besides the primary key. A key holding a null never collides.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("users", ["email"]),
    ("admins", ["email"]),
    ("profiles", ["user_id", "profile_index"]),
    ("watchlist", ["profile_id", "movie_id"]),
    ("watch_history", ["profile_id", "video_id"]),
    ("video_analytics", ["video_id", "date", "region", "device_type"]),
]

# Foreign-key edges: (child table, child column, parent table). Parents are keyed by ``id``.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("profiles", "user_id", "users"),
    ("watchlist", "profile_id", "profiles"),
    ("videos", "uploaded_by", "admins"),
    ("live_events", "created_by", "admins"),
    ("video_analytics", "video_id", "videos"),
    ("watch_history", "user_id", "users"),
    ("watch_history", "profile_id", "profiles"),
    ("watch_history", "video_id", "videos"),
    ("comments", "video_id", "videos"),
    ("comments", "user_id", "users"),
    ("comments", "profile_id", "profiles"),
]

# Tables that hold a primary key ``id`` and take part in validation.
KEYED_TABLES = [
    "users", "profiles", "watchlist", "admins", "videos", "watch_history", "comments",
    "video_analytics", "live_events",
]

# Where the media bucket is served: an object's URL is this, a slash and its key.
MEDIA_BASE_URL = "https://media.example.net"
