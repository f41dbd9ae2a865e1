"""Merging accounts that share an email address.

The oldest account of an address survives; profiles, saved titles, history and
comments of the others move to it. Every step is a join on ids, so an address
that very many accounts share is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.core import normalize_email
from reelpulse.operators.common import number_within_groups
from reelpulse.session import checkpoint_root


def merge_duplicate_accounts(
    users: DataFrame, profiles: DataFrame, watchlist: DataFrame, history: DataFrame, comments: DataFrame
) -> dict[str, DataFrame]:
    """Merge accounts whose addresses differ only in case or white space around them.

    Null and blank addresses match nothing and stay as stored; all others are
    stored in the form that sign-in expects. The survivor's own profiles keep
    their indexes, moved ones follow. Of a merged account's ``Add Profile`` placeholders only the
    first stays; the rest go with all that hangs on them. ``merges`` tells
    which account went into which; ``outcome`` has one row per surviving account.
    """
    checkpoint_root(users.sparkSession)
    address = F.nullif(normalize_email("email"), F.lit(""))
    named = users.select("id", "created_at", address.alias("address")).filter(F.col("address").isNotNull())
    oldest = named.groupBy("address").agg(F.min(F.struct("created_at", "id")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    merges = named.join(oldest, "address").filter("id <> first.id").select(
        F.col("id").alias("user_id"), F.col("first.id").alias("survivor_id"), "created_at"
    ).checkpoint(eager=True)
    into = merges.select("user_id", "survivor_id")

    def moved(rows: DataFrame) -> DataFrame:
        """``rows`` with the surviving account in place of a merged one."""
        return rows.join(into, "user_id", "left").withColumn("user_id", F.coalesce("survivor_id", "user_id")).select(*rows.columns)

    # Profiles of merged accounts, the survivor's own first, then in the order in which the others follow.
    survivors = merges.groupBy(F.col("survivor_id").alias("user_id")).agg(F.count(F.lit(1)).alias("merged_users"))
    own = profiles.join(survivors, "user_id", "left_semi").select(
        *profiles.columns, F.lit(0).alias("_moved"), F.lit(None).cast("timestamp_ntz").alias("_since"), F.lit(None).cast("string").alias("_from")
    )
    new = profiles.join(merges.withColumnRenamed("created_at", "_since"), "user_id").select(
        *[F.col("survivor_id").alias(c) if c == "user_id" else F.col(c) for c in profiles.columns],
        F.lit(1).alias("_moved"), "_since", F.col("user_id").alias("_from"),
    )
    order = ["_moved", "_since", "_from", "profile_index", "id"]
    together = own.unionByName(new)
    first = together.filter(~F.col("is_profile")).groupBy("user_id").agg(F.min(F.struct(*order)).alias("_first")).select(
        "user_id", F.col("_first.id").alias("_placeholder")
    )
    together = together.join(first, "user_id", "left").withColumn("_gone", ~F.col("is_profile") & (F.col("id") != F.col("_placeholder")))
    together = together.checkpoint(eager=True)
    gone = together.filter("_gone").select(F.col("id").alias("profile_id"))
    staying = together.filter(~F.coalesce("_gone", F.lit(False)))
    highest = staying.filter("_moved = 0").groupBy("user_id").agg(F.max("profile_index").alias("_highest"))
    numbered = number_within_groups(staying.filter("_moved = 1"), ["user_id"], [F.col(c).asc() for c in order], "_place")
    renumbered = numbered.join(highest, "user_id", "left").withColumn(
        "profile_index", (F.coalesce("_highest", F.lit(-1)) + F.col("_place")).cast("bigint")
    )
    touched = survivors.select("user_id").unionByName(merges.select("user_id"))
    new_profiles = (
        profiles.join(touched, "user_id", "left_anti")
        .unionByName(staying.filter("_moved = 0").select(*profiles.columns))
        .unionByName(renumbered.select(*profiles.columns))
    )
    new_users = users.join(merges.select(F.col("user_id").alias("id")), "id", "left_anti").withColumn("email", F.coalesce(address, "email"))
    new_history = moved(history.join(gone, "profile_id", "left_anti").select(*history.columns))
    new_comments = moved(comments.join(gone, "profile_id", "left_anti").select(*comments.columns))

    lists = new_profiles.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("profile_index", "id"))), lambda p: p["id"]).alias("profile_ids")
    )
    outcome = new_users.select(F.col("id").alias("user_id"), "email").join(survivors, "user_id", "left").join(lists, "user_id", "left")
    for name, rows in (("history_count", new_history), ("comments_count", new_comments)):
        outcome = outcome.join(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)), "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return {
        "outcome": outcome.select(
            "user_id", "email", F.coalesce("merged_users", zero).alias("merged_users"),
            F.coalesce("profile_ids", F.array().cast("array<string>")).alias("profile_ids"),
            F.coalesce("history_count", zero).alias("history_count"), F.coalesce("comments_count", zero).alias("comments_count"),
        ),
        "users": new_users, "profiles": new_profiles, "watchlist": watchlist.join(gone, "profile_id", "left_anti").select(*watchlist.columns),
        "watch_history": new_history, "comments": new_comments, "merges": into,
    }
