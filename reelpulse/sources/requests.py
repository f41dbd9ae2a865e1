"""The change-request log: write requests as the service received them.

Each row carries ``seq`` (its order), ``ts``, ``actor_id``, ``kind``,
``target_id`` and a JSON ``body``. Retried requests appear twice as identical
rows, so a repeated ``seq`` counts once.

Bodies are parsed once into a ``map<string,string>``: a key's presence is
``map_contains_key`` (so an explicit JSON null is told apart from an absent
key), nested lists and objects arrive as their JSON text, and a body that is
not a JSON object parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.core import json_value

BODY_MAP = "map<string,string>"


def request_log(change_requests: DataFrame, kinds: str | list[str] | None = None) -> DataFrame:
    """Requests of the given kinds with retried copies (same ``seq``) removed."""
    df = change_requests
    if kinds is not None:
        kinds = [kinds] if isinstance(kinds, str) else list(kinds)
        df = df.filter(F.col("kind").isin(kinds))
    return df.dropDuplicates(["seq"])


def body_is_object(body: str | Column = "body") -> Column:
    """True when the body text is one JSON object and nothing else."""
    return json_value(body, "{", BODY_MAP).isNotNull()


def with_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``fields``: the body as a string map, null when the body is not a JSON object."""
    return df.withColumn("fields", json_value(body, "{", BODY_MAP))


def field(name: str, fields: str = "fields") -> Column:
    """A body field as text; null when absent or JSON null."""
    return F.col(fields).getItem(name)


def has_field(name: str, fields: str = "fields") -> Column:
    """Whether the key is present in the body at all (a JSON null counts as present)."""
    return F.coalesce(F.map_contains_key(F.col(fields), F.lit(name)), F.lit(False))


def request_field(change_requests: DataFrame, kind: str, name: str) -> DataFrame:
    """One column ``name``: that body field of every distinct request of ``kind`` (null when missing)."""
    return with_fields(request_log(change_requests, kind)).select(field(name).alias(name))
