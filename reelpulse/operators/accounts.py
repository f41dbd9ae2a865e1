"""Accounts in the legacy document shape, and saved titles per profile.

A document is one account with its ordered profiles (``subProfile``), each
carrying its saved titles (``watchList``). Building documents aggregates
each child table to its parent's grain first, and flattening is two
``explode``s, so both directions are single shuffles keyed on the account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.core import new_id
from reelpulse.operators.common import number_within_groups

WATCH_ITEM = "array<struct<id:bigint,title:string>>"
SUB_PROFILE = (
    "array<struct<id:bigint,name:string,img:string,isProfile:boolean,"
    "watchList:array<struct<id:bigint,title:string>>>>"
)


def user_documents(users: DataFrame, profiles: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """One document per account: ``_id, email, subProfile[], createdAt``.

    Profiles are ordered by ``profile_index``; each ``watchList`` holds the
    profile's saved titles ``(id = movie_id, title)`` by ``movie_id`` when
    ``watchlist`` is given, else it is empty. Accounts without profiles get
    an empty list; profiles of missing accounts appear nowhere.
    """
    prof = profiles.select(F.col("id").alias("profile_id"), "user_id", "profile_index", "name", "img", "is_profile")
    if watchlist is not None:
        saved = watchlist.groupBy("profile_id").agg(
            F.sort_array(F.collect_list(F.struct(F.col("movie_id").alias("id"), "title"))).alias("watchList")
        )
        prof = prof.join(saved, "profile_id", "left")
        wl = F.coalesce(F.col("watchList"), F.array().cast(WATCH_ITEM))
    else:
        wl = F.array().cast(WATCH_ITEM)
    nested = prof.groupBy("user_id").agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("profile_index").alias("_k"),
                        F.struct(
                            F.col("profile_index").alias("id"), "name", "img",
                            F.col("is_profile").alias("isProfile"), wl.alias("watchList"),
                        ).alias("_v"),
                    )
                )
            ),
            lambda x: x["_v"],
        ).alias("subProfile")
    )
    u = users.select(F.col("id").alias("user_id"), "email", F.col("created_at").alias("createdAt"))
    return u.join(nested, "user_id", "left").select(
        F.col("user_id").alias("_id"), "email",
        F.coalesce("subProfile", F.array().cast(SUB_PROFILE)).alias("subProfile"), "createdAt",
    )


def flatten_user_documents(docs: DataFrame) -> dict[str, DataFrame]:
    """Split documents into flat ``users``, ``profiles`` and ``watchlist`` tables.

    Profile ids are derived from the account and the profile's index, so the
    same document always yields the same ids.
    """
    users = docs.select(F.col("_id").alias("user_id"), "email", F.col("createdAt").alias("created_at"))
    subs = docs.select(F.col("_id").alias("user_id"), F.explode("subProfile").alias("p"))
    profiles = subs.select(
        new_id("profile", "user_id", F.col("p.id")).alias("id"), "user_id",
        F.col("p.id").alias("profile_index"), F.col("p.name").alias("name"), F.col("p.img").alias("img"),
        F.col("p.isProfile").alias("is_profile"),
    )
    items = subs.select("user_id", F.col("p.id").alias("profile_index"), F.explode("p.watchList").alias("w"))
    watchlist = items.select(
        new_id("watchlist", "user_id", "profile_index", F.col("w.id")).alias("id"),
        new_id("profile", "user_id", "profile_index").alias("profile_id"),
        "user_id", "profile_index", F.col("w.id").alias("movie_id"), F.col("w.title").alias("title"),
    )
    return {"users": users, "profiles": profiles, "watchlist": watchlist}


def flattened_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The three flattened tables as one tall result tagged by ``table_name``."""
    cols = ["user_id", "profile_index", "movie_id", "email", "name", "img", "is_profile", "title"]
    types = {"profile_index": "bigint", "movie_id": "bigint", "is_profile": "boolean"}

    def tall(name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast(types.get(c, "string")).alias(c) for c in cols],
        )

    return tall("users", tables["users"]).unionByName(tall("profiles", tables["profiles"])).unionByName(
        tall("watchlist", tables["watchlist"])
    )


def profile_watchlist(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each profile's saved titles, newest first, addressed by account and profile index.

    Positions are unbounded per profile, so numbering uses the skew-safe
    range-partitioned scheme instead of one window task per profile.
    """
    p = profiles.select(F.col("id").alias("profile_id"), "user_id", "profile_index")
    j = watchlist.join(p, "profile_id").select(
        "profile_id", "user_id", "profile_index", F.col("id").alias("wl_id"), "movie_id", "title",
        "media_type", "poster_path", "added_at",
    )
    numbered = number_within_groups(j, ["profile_id"], [F.col("added_at").desc(), F.col("wl_id").asc()])
    return numbered.select(
        "user_id", "profile_index", "position", "movie_id", "title", "media_type", "poster_path", "added_at"
    )
