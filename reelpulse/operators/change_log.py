"""The whole change-request log applied to every table, staff and account requests together.

Staff requests change staff, catalog and placements; account requests change
accounts, profiles and saved titles. Neither kind reads what the other
writes, so each is one ordered pass of its own. They meet in watch
history and comments, which lose the rows of deleted videos, accounts and
profiles alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.core import empty_to_null, falsy_default, new_id
from reelpulse.operators.account_feed import ACCOUNT_KINDS, apply_account_changes
from reelpulse.operators.catalog_changes import STAFF_KINDS, apply_catalog_changes, register_admins, upsert_featured
from reelpulse.session import checkpoint_root
from reelpulse.sources.requests import field, request_log, with_fields

# The action that the activity log names for each kind of request.
ACTIONS = {
    "upload": "video_upload", "create": "create", "patch": "update", "publish": "publish", "delete": "delete",
    "register_admin": "create_admin", "login": "login",
}


def _stored_id(ref: str) -> Column:
    """The id under which what a request created (``seq:n``) is stored; other ids stay."""
    return F.when(F.col(ref).startswith("seq:"), new_id("change", ref)).otherwise(F.col(ref))


def activity_log(admins: DataFrame, change_requests: DataFrame, staff: dict[str, DataFrame], registered: DataFrame) -> DataFrame:
    """One entry per accepted staff request: who did what to which video or staff account.

    ``staff`` is the result of :func:`apply_catalog_changes`, ``registered`` the
    outcome of :func:`register_admins`. Logins count if successful and by an active member of staff.
    """
    reqs = with_fields(request_log(change_requests, list(ACTIONS)))
    active = admins.filter("is_active").select(F.col("id").alias("target_id"))
    logins = reqs.filter((F.col("kind") == "login") & (F.lower(field("success")) == "true")).join(active, "target_id", "left_semi")
    accepted = reduce(DataFrame.unionByName, [
        staff["outcomes"].filter("reason IS NULL").select("seq"), registered.filter("accepted").select("seq"), logins.select("seq"),
    ])
    done = reqs.join(accepted, "seq", "left_semi")
    # The title a video had when it was published or deleted: the last one set before.
    asked = done.filter(F.col("kind").isin("publish", "delete")).select(F.col("target_id").alias("id"), "seq", F.lit(True).alias("asks"))
    known = staff["titles"].join(asked.select("id").distinct(), "id", "left_semi").select("id", "seq", F.struct("title").alias("then"))
    before = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    titles = known.unionByName(asked, allowMissingColumns=True).withColumn("then", F.last("then", ignorenulls=True).over(before))
    titles = titles.filter("asks").select("seq", F.col("then.title").alias("title_then"))
    kind, made = F.col("kind"), F.col("kind").isin("upload", "create", "register_admin")
    return done.join(titles, "seq", "left").select(
        "seq", F.when(kind == "login", F.col("target_id")).otherwise(F.col("actor_id")).alias("admin_id"),
        reduce(lambda c, k: c.when(kind == k, ACTIONS[k]), list(ACTIONS)[1:], F.when(kind == "upload", ACTIONS["upload"])).alias("action"),
        F.when(kind == "register_admin", "admin").when(kind != "login", "video").alias("entity_type"),
        F.when(made, F.concat(F.lit("seq:"), F.col("seq").cast("string"))).when(kind != "login", F.col("target_id")).alias("entity_ref"),
        F.when(kind.isin("upload", "create"), field("title")).otherwise(F.col("title_then")).alias("title"),
        F.when(kind == "patch", F.col("body")).alias("patch"),
        F.when(kind == "login", F.coalesce(empty_to_null(field("ip")), F.lit("unknown"))).alias("ip_address"),
        F.col("ts").alias("created_at"),
    )


def staff_activity(videos: DataFrame, admins: DataFrame, change_requests: DataFrame, base_url: str) -> DataFrame:
    """The :func:`activity_log` of a request log over the stored catalog."""
    staff = apply_catalog_changes(videos, admins, change_requests, base_url)
    return activity_log(admins, change_requests, staff, register_admins(admins, change_requests)["outcome"])


def _featured(featured: DataFrame | None, staff: dict[str, DataFrame], change_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The placements left at the end (``featured`` are those so far), and the outcome (``seq, reason``) of every feature request."""
    reqs = with_fields(request_log(change_requests, "feature")).select("seq", field("video_id").alias("id"))
    lives = staff["lives"].withColumn("known", F.lit(True))
    alive = F.col("known") & (F.col("birth").isNull() | (F.col("birth") < F.col("seq"))) & (F.col("death").isNull() | (F.col("death") > F.col("seq")))
    judged = reqs.join(lives, "id", "left").select("seq", F.when(~F.coalesce(alive, F.lit(False)), "unknown_video").alias("reason"))
    accepted = change_requests.join(judged.filter("reason IS NULL"), "seq", "left_semi")
    placed = upsert_featured(featured, staff["lives"].select("id"), accepted)["featured_content"]
    gone = staff["deleted"].select(F.col("id").alias("video_id"))
    return placed.join(gone, "video_id", "left_anti").select(*placed.columns), judged


def _account_rows(
    users: DataFrame, profiles: DataFrame, watchlist: DataFrame, out: dict[str, DataFrame], change_requests: DataFrame
) -> dict[str, DataFrame]:
    """Full rows of the three account tables for the state that the account feed ends in."""
    reqs = with_fields(request_log(change_requests, ACCOUNT_KINDS))
    signups = reqs.filter("kind = 'signup'").select(
        F.concat(F.lit("seq:"), F.col("seq").cast("string")).alias("id"), field("password_hash").alias("password_hash"),
        field("display_name").alias("display_name"), F.col("ts").alias("created_at"),
    )
    kept = users.drop("email").join(out["users"], "id").select(*users.columns)
    new = signups.join(out["users"], "id").withColumn("id", _stored_id("id"))
    new_users = kept.unionByName(new, allowMissingColumns=True).select(*users.columns)

    own = [c for c in profiles.columns if c not in ("user_id", "profile_index", "name", "img")]
    kept = profiles.select(*own).join(out["profiles"], "id").select(*profiles.columns)
    added = out["profiles"].filter(F.col("id").startswith("seq:")).withColumn("seq", F.split("id", ":")[1].cast("bigint"))
    new = added.join(reqs.select("seq", "ts"), "seq").select(
        _stored_id("id").alias("id"), _stored_id("user_id").alias("user_id"), "profile_index", "name",
        F.coalesce("img", F.lit("/img/icons/default.png")).alias("img"),
        (~F.col("id").rlike(r"^seq:\d+:0$")).alias("is_profile"), F.col("ts").alias("created_at"),
    )
    new_profiles = kept.unionByName(new.select(*profiles.columns))

    last = out["saves"].groupBy("profile_id", "movie_id").agg(F.max("seq").alias("seq"))
    saved = last.join(reqs.drop("kind"), "seq").select(
        new_id("watchlist", "seq").alias("id"), _stored_id("profile_id").alias("profile_id"), "movie_id",
        falsy_default(field("title"), field("name")).alias("title"), field("poster_path").alias("poster_path"),
        field("backdrop_path").alias("backdrop_path"), falsy_default(field("media_type"), F.lit("movie")).alias("media_type"),
        F.col("ts").alias("added_at"),
    )
    gone = out["removed_profiles"].select(F.col("id").alias("profile_id"))
    kept = watchlist.join(gone, "profile_id", "left_anti").join(last, ["profile_id", "movie_id"], "left_anti")
    return {"users": new_users, "profiles": new_profiles, "watchlist": kept.select(*watchlist.columns).unionByName(saved.select(*watchlist.columns))}


def replay_change_log(tables: dict[str, DataFrame], change_requests: DataFrame, base_url: str) -> dict[str, DataFrame]:
    """Bring all tables up to date with the whole log; every distinct ``seq`` is applied once, in order.

    ``tables`` holds admins, users, profiles, watchlist, videos,
    video_analytics, watch_history and comments, and featured_content unless
    it starts empty. A log may be applied in parts, each to the tables that
    the part before left, with the same result. Returns the new tables,
    ``featured_content``, the refused requests with their reason
    (``rejects``) and the activity log of staff (``activity``).
    """
    t = tables
    checkpoint_root(change_requests.sparkSession)
    log = request_log(change_requests).checkpoint(eager=True)
    staff = apply_catalog_changes(t["videos"], t["admins"], log, base_url)
    accounts = apply_account_changes(t["users"], t["profiles"], t["watchlist"], log)
    registered = register_admins(t["admins"], log)
    placements, featured = _featured(t.get("featured_content"), staff, log)
    videos = staff["deleted"].select(F.col("id").alias("video_id"))
    users = accounts["dead_users"].select(F.col("id").alias("user_id"))
    profiles = accounts["removed_profiles"].select(F.col("id").alias("profile_id"))

    def left(rows: DataFrame, *gone: DataFrame) -> DataFrame:
        return reduce(lambda df, ids: df.join(ids, ids.columns, "left_anti"), gone, rows).select(*rows.columns)

    outcomes = [staff["outcomes"], accounts["outcomes"], featured, registered["outcome"].select("seq", "reason")]
    refused = reduce(DataFrame.unionByName, [o.select("seq", "reason") for o in outcomes]).filter("reason IS NOT NULL")
    return {
        **_account_rows(t["users"], t["profiles"], t["watchlist"], accounts, log),
        "admins": registered["admins"], "videos": staff["videos"], "featured_content": placements,
        "video_analytics": left(t["video_analytics"], videos),
        "watch_history": left(t["watch_history"], videos, users, profiles), "comments": left(t["comments"], videos, users, profiles),
        "rejects": log.select("seq", "kind", "target_id").join(refused, "seq"),
        "activity": activity_log(t["admins"], log, staff, registered["outcome"]),
    }


def append_activity(entries: DataFrame, known: DataFrame | None, log_path: str) -> None:
    """Append the entries that the log (``known``) doesn't hold yet, so that a rerun adds nothing; one folder per day."""
    new = entries if known is None else entries.join(known.select("seq"), "seq", "left_anti")
    new.withColumn("day", F.to_date("created_at")).write.mode("append").partitionBy("day").parquet(log_path)
