"""The catalog's public API shape and its stored shape.

The API shape renames columns to camelCase, parses the JSON list columns,
turns null counters into 0 and zero sizes into null. The stored shape is the
reverse for the columns the store keeps as text or integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.casing import to_camel
from reelpulse.functions.core import json_list, json_text

ZERO_IF_NULL = ("views", "likes", "shares", "comments_count")
NULL_IF_ZERO = ("duration", "file_size", "featured_order")
JSON_LISTS = ("tags", "subtitles")


def video_api_view(videos: DataFrame) -> DataFrame:
    """The catalog in its public API shape, one row per video."""
    cols = []
    for f in videos.schema.fields:
        c = F.col(f.name)
        if f.name in ZERO_IF_NULL:
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif f.name in NULL_IF_ZERO:
            c = F.nullif(c, F.lit(0).cast(f.dataType))
        elif f.name in JSON_LISTS:
            c = json_list(c)
        elif f.name == "featured":
            c = F.coalesce(c.cast("boolean"), F.lit(False))
        cols.append(c.alias(to_camel(f.name)))
    return videos.select(*cols)


STORAGE_COLUMNS = [
    "id", "title", "tags", "subtitles", "featured", "views", "likes", "shares", "comments_count",
    "duration", "file_size", "featured_order",
]


def video_storage_view(api_rows: DataFrame) -> DataFrame:
    """API-shaped rows back to the stored form: lists to JSON text, ``featured`` to 0/1."""
    src = {to_camel(c): c for c in STORAGE_COLUMNS}
    cols = []
    for camel, snake in src.items():
        c = F.col(camel)
        if snake in JSON_LISTS:
            c = json_text(c)
        elif snake == "featured":
            c = F.when(F.coalesce(c, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")
        cols.append(c.alias(snake))
    return api_rows.select(*cols)
