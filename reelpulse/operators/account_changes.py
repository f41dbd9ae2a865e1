"""Batch writes to accounts, profiles and saved titles.

Each operator takes the current snapshots and the change-request log, and
returns a dict of DataFrames: the new snapshot(s), a per-request outcome or
report, and ``rejects`` with a reason. Requests are applied in ``seq`` order
with these set-based equivalents of one-at-a-time processing:

* *first wins* (a unique value claimed twice) is ``min(seq)`` per value;
* *last wins* (replacing a row or a field) is ``max_by(value, seq)`` per key;
* *next free index* is the account's highest index plus the request's rank
  among that account's accepted requests, numbered with the skew-safe
  range-partitioned scheme.

All of these are aggregates with map-side partial results, so a very busy
account or key does not land whole in one task. New ids are derived from
the request (``seq``) so a retried task produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.core import email_is_valid, empty_to_null, falsy_default, new_id, normalize_email
from reelpulse.operators.common import number_within_groups
from reelpulse.operators.quality import removal_report
from reelpulse.session import checkpoint_root
from reelpulse.sources.requests import field, request_log, with_fields


def _requests(change_requests: DataFrame, kind: str) -> DataFrame:
    return with_fields(request_log(change_requests, kind))


def _reject(df: DataFrame, reason_col: str = "reason") -> DataFrame:
    return df.filter(F.col(reason_col).isNotNull()).select("seq", "kind", "target_id", F.col(reason_col).alias("reason"))


# ---------------------------------------------------------------- accounts


def default_profiles(new_users: DataFrame) -> DataFrame:
    """Two profiles per new account: index 0 ``Add Profile`` (the placeholder) and index 1 ``kids``."""
    rows = new_users.select(
        F.col("id").alias("user_id"), "created_at",
        F.inline(
            F.array(
                F.struct(F.lit(0).cast("bigint").alias("profile_index"), F.lit("Add Profile").alias("name"), F.lit(False).alias("is_profile")),
                F.struct(F.lit(1).cast("bigint").alias("profile_index"), F.lit("kids").alias("name"), F.lit(True).alias("is_profile")),
            )
        ),
    )
    return rows.select(
        new_id("profile", "user_id", "profile_index").alias("id"), "user_id", "profile_index", "name",
        F.lit("/img/icons/default.png").alias("img"), "is_profile", "created_at",
    )


def register_users(users: DataFrame, profiles: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Register signups with validated, normalized emails; first request per address wins.

    Validity is judged on the address as given (before trimming); the stored
    form is trimmed and lower-cased. Passwords arrive as opaque hashes and are
    never echoed in the outcome.
    """
    r = _requests(change_requests, "signup").select(
        "seq", "ts", "kind", "target_id", field("email").alias("raw_email"),
        field("password_hash").alias("password_hash"), field("display_name").alias("display_name"),
    )
    r = r.withColumn("email", normalize_email("raw_email"))
    taken = users.select(F.col("email")).filter(F.col("email").isNotNull()).distinct().withColumn("_taken", F.lit(True))
    r = r.join(taken, "email", "left")
    reason = (
        F.when(~email_is_valid("raw_email"), F.lit("invalid_email"))
        .when(F.coalesce(F.col("password_hash"), F.lit("")) == "", F.lit("missing_password"))
        .when(F.coalesce(F.col("_taken"), F.lit(False)), F.lit("email_taken"))
    )
    r = r.withColumn("reason", reason)
    first = r.filter(F.col("reason").isNull()).groupBy("email").agg(F.min("seq").alias("_first"))
    r = r.join(first, "email", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("seq") != F.col("_first")), F.lit("duplicate_email")).otherwise(F.col("reason"))
    )
    ok = F.col("reason").isNull()
    outcome = r.select(
        "seq", ok.alias("accepted"), "reason",
        F.when(ok, new_id("user", "seq")).alias("user_id"),
        F.when(ok, F.col("email")).alias("email"),
        F.when(ok, F.col("ts")).alias("created_at"),
        F.when(ok, F.lit(2)).otherwise(F.lit(0)).cast("bigint").alias("profiles_created"),
    )
    new_users = r.filter(ok).select(
        new_id("user", "seq").alias("id"), "email", "password_hash", F.col("ts").alias("created_at"),
        F.lit(None).cast("string").alias("phone_number"), "display_name",
        F.lit(None).cast("string").alias("oauth_provider"), F.lit(None).cast("string").alias("avatar_url"),
    )
    new_profiles = default_profiles(new_users)
    return {
        "outcome": outcome,
        "users": users.unionByName(new_users),
        "profiles": profiles.unionByName(new_profiles),
        "rejects": _reject(r),
    }


def update_user_emails(users: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Apply email changes as given; an address already stored or claimed by an earlier request is refused."""
    r = _requests(change_requests, "update_email").select(
        "seq", "ts", "kind", "target_id", field("email").alias("email")
    )
    known = users.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    stored = users.select("email").filter(F.col("email").isNotNull()).distinct().withColumn("_stored", F.lit(True))
    r = r.join(known, "target_id", "left").join(stored, "email", "left")
    reason = (
        F.when(F.coalesce(F.col("email"), F.lit("")) == "", F.lit("empty_email"))
        .when(F.col("_known").isNull(), F.lit("unknown_user"))
        .when(F.coalesce(F.col("_stored"), F.lit(False)), F.lit("email_taken"))
    )
    r = r.withColumn("reason", reason)
    first = r.filter(F.col("reason").isNull()).groupBy("email").agg(F.min("seq").alias("_first"))
    r = r.join(first, "email", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("seq") != F.col("_first")), F.lit("email_taken")).otherwise(F.col("reason"))
    )
    final = r.filter(F.col("reason").isNull()).groupBy(F.col("target_id").alias("id")).agg(
        F.max_by("email", "seq").alias("_new_email")
    )
    new_users = users.join(final, "id", "left").withColumn("changed", F.col("_new_email").isNotNull()).withColumn(
        "email", F.coalesce("_new_email", "email")
    )
    return {
        "outcome": new_users.select("id", "email", "changed"),
        "users": new_users.drop("_new_email", "changed"),
        "rejects": _reject(r),
    }


def delete_users(
    users: DataFrame, profiles: DataFrame, watchlist: DataFrame, history: DataFrame, comments: DataFrame,
    change_requests: DataFrame,
) -> dict[str, DataFrame]:
    """Delete accounts with their profiles, saved titles, history and comments; count what each table lost."""
    targets = request_log(change_requests, "delete_user").select(F.col("target_id").alias("id")).distinct()
    gone_users = users.select("id").join(targets, "id", "left_semi")
    gone_profiles = profiles.join(gone_users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("id")
    new_users = users.join(gone_users, "id", "left_anti")
    new_profiles = profiles.join(gone_profiles, "id", "left_anti")
    gp = gone_profiles.select(F.col("id").alias("profile_id"))
    gu = gone_users.select(F.col("id").alias("user_id"))
    new_watchlist = watchlist.join(gp, "profile_id", "left_anti")
    new_history = history.join(gu, "user_id", "left_anti").join(gp, "profile_id", "left_anti")
    new_comments = comments.join(gu, "user_id", "left_anti").join(gp, "profile_id", "left_anti")
    report = removal_report([
        ("users", users, new_users), ("profiles", profiles, new_profiles), ("watchlist", watchlist, new_watchlist),
        ("watch_history", history, new_history), ("comments", comments, new_comments),
    ])
    return {
        "report": report, "users": new_users, "profiles": new_profiles, "watchlist": new_watchlist,
        "watch_history": new_history, "comments": new_comments,
    }


# ---------------------------------------------------------------- profiles


def append_profiles(users: DataFrame, profiles: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """New profiles take the account's highest index plus one (0 for the first); gaps stay, no cap."""
    r = _requests(change_requests, "add_profile").select(
        "seq", "ts", "kind", "target_id", field("name").alias("name"), field("img").alias("img")
    )
    known = users.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    r = r.join(known, "target_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), F.lit("unknown_user"))
        .when(F.col("name").isNull() | F.col("img").isNull(), F.lit("missing_field")),
    )
    top = profiles.groupBy(F.col("user_id").alias("target_id")).agg(F.max("profile_index").alias("_max"))
    ok = r.filter(F.col("reason").isNull())
    numbered = number_within_groups(ok, ["target_id"], [F.col("seq").asc()], "_rank")
    added = numbered.join(top, "target_id", "left").select(
        "seq", new_id("profile", "seq").alias("profile_id"), F.col("target_id").alias("user_id"),
        (F.coalesce(F.col("_max"), F.lit(-1)) + F.col("_rank")).cast("bigint").alias("profile_index"),
        "name", "img", F.lit(True).alias("is_profile"), F.col("ts").alias("created_at"),
    )
    new_rows = added.select(
        F.col("profile_id").alias("id"), "user_id", "profile_index", "name", "img", "is_profile", "created_at"
    )
    return {"outcome": added, "profiles": profiles.unionByName(new_rows), "rejects": _reject(r)}


def patch_profiles(profiles: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Set name and image by (account, index); a null or empty value keeps the old one; later wins per field."""
    r = _requests(change_requests, "patch_profile").select(
        "seq", "kind", "target_id", F.expr("try_cast(fields['profile_index'] as bigint)").alias("profile_index"),
        empty_to_null(field("name")).alias("name"), empty_to_null(field("img")).alias("img"),
    )
    keys = profiles.select(
        F.col("user_id").alias("target_id"), "profile_index", F.lit(True).alias("_known"),
        F.col("name").alias("_old_name"), F.col("img").alias("_old_img"),
    )
    r = r.join(keys, ["target_id", "profile_index"], "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit("unknown_profile"))
    )
    ok = r.filter(F.col("reason").isNull()).withColumn(
        "_alters",
        F.coalesce(F.col("name") != F.col("_old_name"), F.lit(False))
        | F.coalesce(F.col("img") != F.col("_old_img"), F.lit(False)),
    )
    last = ok.groupBy(F.col("target_id").alias("user_id"), "profile_index").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("seq"))).alias("_name"),
        F.max_by("img", F.when(F.col("img").isNotNull(), F.col("seq"))).alias("_img"),
        F.max("_alters").alias("_changed"),
    )
    j = profiles.join(last, ["user_id", "profile_index"], "left")
    new = j.select(
        "id", "user_id", "profile_index",
        F.coalesce(F.col("_name"), F.col("name")).alias("name"),
        F.coalesce(F.col("_img"), F.col("img")).alias("img"),
        "is_profile", "created_at", F.coalesce(F.col("_changed"), F.lit(False)).alias("changed"),
    )
    return {
        "outcome": new.select("id", "user_id", "profile_index", "name", "img", "changed"),
        "profiles": new.drop("changed"),
        "rejects": _reject(r),
    }


def delete_and_reindex_profiles(
    profiles: DataFrame, watchlist: DataFrame, history: DataFrame, comments: DataFrame, change_requests: DataFrame
) -> dict[str, DataFrame]:
    """Delete profiles (by pre-batch index) with their rows, then renumber survivors above index 1.

    A survivor with index above 1 takes its zero-based position among the
    account's survivors; if that would give two survivors the same index, the
    account keeps its indexes and is reported as a reject.
    """
    req = _requests(change_requests, "delete_profile").select(
        F.col("target_id").alias("user_id"), F.expr("try_cast(fields['profile_index'] as bigint)").alias("profile_index")
    ).distinct()
    doomed = profiles.join(req, ["user_id", "profile_index"], "left_semi").select("id", "user_id")
    affected = doomed.select("user_id").distinct()
    survivors = profiles.join(doomed.select("id"), "id", "left_anti")
    touched = survivors.join(affected, "user_id", "left_semi")
    numbered = number_within_groups(touched, ["user_id"], [F.col("profile_index").asc(), F.col("id").asc()], "_pos")
    renum = numbered.withColumn(
        "_new", F.when(F.col("profile_index") > 1, F.col("_pos") - 1).otherwise(F.col("profile_index"))
    )
    clash = renum.groupBy("user_id", "_new").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(
        "user_id"
    ).distinct()
    renum = renum.join(clash.withColumn("_clash", F.lit(True)), "user_id", "left").withColumn(
        "profile_index",
        F.when(F.col("_clash").isNull(), F.col("_new")).otherwise(F.col("profile_index")).cast("bigint"),
    ).select(*profiles.columns, F.coalesce("_clash", F.lit(False)).alias("_clash"))
    # Only the affected accounts' profiles; materialized once for the snapshot, the outcome and the rejects.
    checkpoint_root(profiles.sparkSession)
    renum = renum.checkpoint(eager=False)
    clash = renum.filter("_clash").select("user_id").distinct()
    new_profiles = survivors.join(affected, "user_id", "left_anti").unionByName(renum.drop("_clash"))
    gp = doomed.select(F.col("id").alias("profile_id"))
    return {
        "outcome": new_profiles.select("id", "user_id", "profile_index"),
        "profiles": new_profiles,
        "watchlist": watchlist.join(gp, "profile_id", "left_anti"),
        "watch_history": history.join(gp, "profile_id", "left_anti"),
        "comments": comments.join(gp, "profile_id", "left_anti"),
        "rejects": clash.select(F.col("user_id").alias("target_id"), F.lit("index_collision").alias("reason")),
    }


# ---------------------------------------------------------------- saved titles


def upsert_watchlist(profiles: DataFrame, watchlist: DataFrame, change_requests: DataFrame) -> dict[str, DataFrame]:
    """Save titles by (account, profile index); a later save replaces the whole entry for (profile, movie).

    Fallbacks: ``movie_id`` ← ``id``, ``title`` ← ``name``, ``media_type`` ←
    ``movie``; empty and zero values count as missing.
    """
    r = _requests(change_requests, "save_watchlist").select(
        "seq", "ts", "kind", "target_id",
        F.expr("try_cast(fields['profile_index'] as bigint)").alias("profile_index"),
        F.expr("try_cast(fields['movie_id'] as bigint)").alias("_mid"),
        F.expr("try_cast(fields['id'] as bigint)").alias("_id"),
        field("title").alias("_title"), field("name").alias("_name"), field("media_type").alias("_mt"),
        field("poster_path").alias("poster_path"), field("backdrop_path").alias("backdrop_path"),
    )
    r = r.select(
        "*",
        falsy_default(F.col("_mid"), F.col("_id")).alias("movie_id"),
        falsy_default(F.col("_title"), F.col("_name")).alias("title"),
        falsy_default(F.col("_mt"), F.lit("movie")).alias("media_type"),
    )
    p = profiles.select(F.col("id").alias("profile_id"), F.col("user_id").alias("target_id"), "profile_index")
    r = r.join(p, ["target_id", "profile_index"], "left").withColumn(
        "reason",
        F.when(F.col("profile_id").isNull(), F.lit("unknown_profile"))
        .when(F.coalesce(F.col("movie_id"), F.lit(0)) == 0, F.lit("missing_movie_id"))
        .when(F.coalesce(F.col("title"), F.lit("")) == "", F.lit("missing_title")),
    )
    ok = r.filter(F.col("reason").isNull())
    latest = ok.groupBy("profile_id", "movie_id").agg(
        F.max_by(
            F.struct(
                new_id("watchlist", "seq").alias("id"), "title", "poster_path", "backdrop_path", "media_type",
                F.col("ts").alias("added_at"),
            ),
            "seq",
        ).alias("w")
    ).select("profile_id", "movie_id", "w.*")
    kept = watchlist.join(latest.select("profile_id", "movie_id"), ["profile_id", "movie_id"], "left_anti")
    new_wl = kept.unionByName(latest)
    return {
        "outcome": new_wl.select("profile_id", "movie_id", "title", "media_type", "poster_path", "backdrop_path", "added_at"),
        "watchlist": new_wl,
        "rejects": _reject(r),
    }

