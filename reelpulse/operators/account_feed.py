"""The account change feed applied as one ordered pass.

Requests of kinds signup, update_email, delete_user, add_profile,
patch_profile, delete_profile and save_watchlist are applied in ``seq``
order, each seeing every earlier effect. Requests only ever address accounts
that existed before the feed (an account created by a signup is never
addressed later), which splits the work in two:

Email ownership (across accounts)
    A signup or email change *claims* an address; it succeeds when nobody
    owns that address at its ``seq``. An owner holds an address from its
    accepted claim (or from the start, for stored emails) until its next
    accepted email change or its deletion. Whether a claim succeeds depends
    only on earlier claims, so the set of accepted claims is the unique
    fixed point of "accepted claims → ownership intervals → uncovered
    claims", reached by iterating from no accepted claims; the loop runs
    until nothing changes, with no cap. Coverage is an as-of lookup per
    address (running maximum of interval ends before the claim), never a
    pairing of claims with intervals.

Profiles and saved titles (within one account)
    The next free index, delete-then-renumber and index-addressed saves are
    a sequential state machine per account, folded with ``applyInArrow``
    over that account's own rows only: its profiles and its requests, never
    its saved titles, history or comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from reelpulse.functions.core import email_is_valid, falsy_default, normalize_email
from reelpulse.session import checkpoint_root
from reelpulse.sources.requests import field, request_log, with_fields

ACCOUNT_KINDS = [
    "signup", "update_email", "delete_user", "add_profile", "patch_profile", "delete_profile", "save_watchlist",
]
NEVER = (1 << 63) - 1
ALWAYS = -(1 << 63)


DEFAULT_PROFILES = ["Add Profile", "kids"]  # of a new account, by index


def _ref_of_signup(seq_col: str = "seq") -> F.Column:
    return F.concat(F.lit("seq:"), F.col(seq_col).cast("string"))


# ---------------------------------------------------------------- email ownership


def resolve_email_claims(users: DataFrame, reqs: DataFrame, deaths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted email claims ``(seq, user_ref, email, is_signup)`` and the outcome (``seq, reason``) of every claim.

    ``reqs`` are distinct requests with parsed ``fields``; ``deaths`` maps a
    stored account (``user_ref``) to the ``seq`` of its deletion.
    """
    signups = reqs.filter(F.col("kind") == "signup").select(
        "seq", _ref_of_signup().alias("user_ref"), normalize_email(field("email")).alias("email"),
        F.lit(True).alias("is_signup"),
        F.when(~email_is_valid(field("email")), "invalid_email")
        .when(F.coalesce(field("password_hash"), F.lit("")) == "", "missing_password").alias("reason"),
    )
    known = users.select(F.col("id").alias("user_ref"), F.lit(True).alias("_known"))
    updates = (
        reqs.filter(F.col("kind") == "update_email")
        .select("seq", F.col("target_id").alias("user_ref"), field("email").alias("email"), F.lit(False).alias("is_signup"))
        .join(known, "user_ref", "left")
        .join(deaths, "user_ref", "left")
        .withColumn(
            "reason",
            F.when(F.col("_known").isNull() | (F.col("seq") > F.col("_death")), "unknown_user")
            .when(F.coalesce(F.col("email"), F.lit("")) == "", "missing_email"),
        )
        .drop("_death", "_known")
    )
    checkpoint_root(users.sparkSession)
    judged = signups.unionByName(updates).checkpoint(eager=True)
    claims = judged.filter("reason IS NULL").drop("reason")
    stored = users.filter(F.col("email").isNotNull()).select(
        F.col("id").alias("user_ref"), "email", F.lit(ALWAYS).alias("start")
    )
    accepted = claims.limit(0).select("seq")
    while True:
        acc = claims.join(accepted, "seq", "left_semi")
        starts = stored.unionByName(acc.select("user_ref", "email", F.col("seq").alias("start")))
        w_user = Window.partitionBy("user_ref").orderBy("start")
        intervals = starts.join(deaths, "user_ref", "left").select(
            "email", "start",
            F.coalesce(F.lead("start").over(w_user), F.col("_death"), F.lit(NEVER)).alias("end"),
        )
        probes = claims.select("email", F.col("seq").alias("start"), F.lit(None).cast("bigint").alias("end"), "seq")
        events = intervals.withColumn("seq", F.lit(None).cast("bigint")).withColumn("_probe", F.lit(0)).unionByName(
            probes.withColumn("_probe", F.lit(-1))
        )
        # Claim rows sort before an interval starting at the same seq (its own), so only earlier intervals count.
        # One that ends at this very seq is the requester's own: an account can't claim the address it has.
        w_email = Window.partitionBy("email").orderBy("start", "_probe").rowsBetween(Window.unboundedPreceding, -1)
        covered = events.withColumn("_max_end", F.max("end").over(w_email)).filter(F.col("_probe") == -1)
        new_accepted = covered.filter(F.col("_max_end").isNull() | (F.col("_max_end") < F.col("seq"))).select("seq")
        new_accepted = new_accepted.checkpoint(eager=True)
        if new_accepted.exceptAll(accepted).isEmpty() and accepted.exceptAll(new_accepted).isEmpty():
            break
        accepted = new_accepted
    granted = accepted.withColumn("_granted", F.lit(True))
    outcomes = judged.join(granted, "seq", "left").select(
        "seq", F.coalesce("reason", F.when(F.col("_granted").isNull(), "email_taken")).alias("reason")
    )
    return claims.join(accepted, "seq", "left_semi"), outcomes


# ---------------------------------------------------------------- per-account profile fold

FOLD_OUTPUT = T.StructType([
    T.StructField("user_ref", T.StringType()),
    T.StructField("otype", T.StringType()),       # profile | save | user | outcome
    T.StructField("seq", T.LongType()),
    T.StructField("pkey", T.StringType()),
    T.StructField("pindex", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("img", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("text", T.StringType()),        # the reason of a refused request; "gone" for a deleted account
])
FOLD_INPUT = "user_ref string, rtype string, seq bigint, kind string, pkey string, pindex bigint, name string, img string, movie_id bigint, ok boolean"


def account_fold():
    """The per-account fold, built as a closure so it travels to Python workers by value (it needs only pyarrow)."""
    from types import SimpleNamespace

    import pyarrow as pa

    kinds = {"seq": pa.int64(), "pindex": pa.int64(), "movie_id": pa.int64()}
    fields = [(f.name, kinds.get(f.name, pa.string())) for f in FOLD_OUTPUT.fields]

    def fold_account(rows):
        """Apply one account's profile and saved-title requests in seq order."""
        user, alive = rows["user_ref"][0].as_py(), False
        profiles, reqs, out = [], [], []              # a profile: index, key, name, img
        for r in (SimpleNamespace(**row) for row in rows.to_pylist()):
            if r.rtype == "profile":
                profiles.append([r.pindex, r.pkey, r.name, r.img])
            elif r.rtype == "user":
                alive = True
            else:
                reqs.append(r)
        known = alive
        for r in sorted(reqs, key=lambda r: r.seq):
            reason = None
            at = [p for p in profiles if p[0] == r.pindex] if r.pindex is not None else []
            if r.kind in ("delete_user", "add_profile") and not alive:
                reason = "unknown_user"
            elif r.kind == "delete_user":
                alive, profiles = False, []
            elif r.kind == "add_profile":
                if r.ok:
                    top = max((p[0] for p in profiles), default=-1)
                    profiles.append([top + 1, f"seq:{r.seq}", r.name, r.img])
                else:
                    reason = "missing_field"
            elif not at:
                reason = "unknown_profile"
            elif r.kind == "patch_profile":
                for p in at:
                    p[2], p[3] = r.name or p[2], r.img or p[3]
            elif r.kind == "delete_profile":
                profiles = sorted((p for p in profiles if p[0] != r.pindex), key=lambda p: (p[0], p[1]))
                moved = [place if p[0] > 1 else p[0] for place, p in enumerate(profiles)]
                if len(set(moved)) == len(profiles):
                    for p, index in zip(profiles, moved, strict=True):
                        p[0] = index
                else:
                    reason = "index_collision"
            elif r.ok:
                out.append((user, "save", r.seq, min(p[1] for p in at), None, None, None, r.movie_id, None))
            else:
                reason = "missing_field"
            out.append((user, "outcome", r.seq, None, None, None, None, None, reason))
        out += [(user, "profile", None, p[1], p[0], p[2], p[3], None, None) for p in profiles]
        out.append((user, "user", None, None, None, None, None, None, "gone" if known and not alive else None))
        return pa.table([pa.array(values, kind) for values, (_, kind) in zip(zip(*out, strict=True), fields, strict=True)], names=[n for n, _ in fields])

    return fold_account


def apply_account_changes(
    users: DataFrame, profiles: DataFrame, watchlist: DataFrame, change_requests: DataFrame
) -> dict[str, DataFrame]:
    """Apply the account feed in one ordered pass.

    ``users`` (``id, email``), ``profiles`` (``id, user_id, profile_index, name,
    img``) and ``watchlist`` (``profile_id, movie_id``) are the state after
    the last request. What request ``n`` created is called ``seq:n``; a signup's
    two profiles ``seq:n:0`` and ``seq:n:1``, whose picture is left open.
    ``outcomes`` has the ``reason`` each request was refused for, null if
    accepted. ``saves`` lists the accepted saves (``seq, profile_id, movie_id``),
    ``dead_users`` and ``removed_profiles`` the stored rows that are gone (``id``).
    """
    reqs = with_fields(request_log(change_requests, ACCOUNT_KINDS))
    checkpoint_root(users.sparkSession)
    reqs = reqs.checkpoint(eager=True)
    known = users.select(F.col("id").alias("user_ref"))
    deaths = (
        reqs.filter(F.col("kind") == "delete_user").select(F.col("target_id").alias("user_ref"), "seq")
        .join(known, "user_ref", "left_semi").groupBy("user_ref").agg(F.min("seq").alias("_death"))
    )
    claims, claim_outcomes = resolve_email_claims(users, reqs, deaths)

    # Per-account fold inputs: the requests on an account, whether it exists, and its profiles.
    movie = falsy_default(F.expr("try_cast(fields['movie_id'] as bigint)"), F.expr("try_cast(fields['id'] as bigint)"))
    title = falsy_default(field("title"), field("name"))
    to_fold = ["delete_user", "add_profile", "patch_profile", "delete_profile", "save_watchlist"]
    req_rows = reqs.filter(F.col("kind").isin(to_fold)).select(
        F.col("target_id").alias("user_ref"), F.lit("req").alias("rtype"), "seq", "kind", F.lit(None).cast("string").alias("pkey"),
        F.expr("try_cast(fields['profile_index'] as bigint)").alias("pindex"), field("name").alias("name"), field("img").alias("img"),
        F.when(F.col("kind") == "save_watchlist", movie).alias("movie_id"),
        F.when(F.col("kind") == "add_profile", field("name").isNotNull() & field("img").isNotNull())
        .when(F.col("kind") == "save_watchlist", (F.coalesce(movie, F.lit(0)) != 0) & (F.coalesce(title, F.lit("")) != ""))
        .otherwise(F.lit(True)).alias("ok"),
    )
    # Accounts without a request keep their stored profiles; requests to nobody need no fold.
    active = req_rows.select("user_ref").dropna().distinct()
    there = known.join(active, "user_ref", "left_semi").withColumn("rtype", F.lit("user"))
    prof_rows = profiles.withColumnRenamed("user_id", "user_ref").join(active, "user_ref", "left_semi").select(
        "user_ref", F.lit("profile").alias("rtype"), F.col("id").alias("pkey"), F.col("profile_index").alias("pindex"), "name", "img"
    )
    found = there.select("user_ref").unionByName(prof_rows.select("user_ref")).distinct()
    nobody = req_rows.join(found, "user_ref", "left_anti").select(
        "seq", F.when(F.col("kind").isin("delete_user", "add_profile"), "unknown_user").otherwise("unknown_profile").alias("reason")
    )
    empty = users.sparkSession.createDataFrame([], FOLD_INPUT)
    folds = empty
    for rows in (req_rows.join(found, "user_ref", "left_semi"), there, prof_rows):
        folds = folds.unionByName(rows, allowMissingColumns=True)
    # Hash-partition by account explicitly so the Python fold is spread over all tasks (a count-based
    # repartition is never coalesced into a single partition by adaptive execution).
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folded = folds.repartition(parts, "user_ref").groupBy("user_ref").applyInArrow(account_fold(), FOLD_OUTPUT).checkpoint(eager=True)

    done = folded.filter("otype = 'user'").select("user_ref", (F.col("text") == "gone").alias("gone"))
    dead = done.filter("gone").select(F.col("user_ref").alias("id"))
    last_email = claims.filter(~F.col("is_signup")).groupBy(F.col("user_ref").alias("id")).agg(F.max_by("email", "seq").alias("_email"))
    signed_up = claims.filter("is_signup").select(F.col("user_ref").alias("id"), "email")
    users_new = users.select("id", "email").join(dead, "id", "left_anti").join(last_email, "id", "left").select(
        "id", F.coalesce("_email", "email").alias("email")
    ).unionByName(signed_up)

    columns = ["id", "user_id", "profile_index", "name", "img"]
    after = folded.filter("otype = 'profile'").select(
        F.col("pkey").alias("id"), F.col("user_ref").alias("user_id"), F.col("pindex").alias("profile_index"), "name", "img"
    )
    handled = done.select(F.col("user_ref").alias("user_id"))
    defaults = signed_up.select(
        F.col("id").alias("user_id"),
        F.inline(F.array(*[F.struct(F.lit(i).cast("bigint").alias("profile_index"), F.lit(n).alias("name")) for i, n in enumerate(DEFAULT_PROFILES)])),
    ).select(
        F.concat("user_id", F.lit(":"), F.col("profile_index").cast("string")).alias("id"), "user_id", "profile_index", "name",
        F.lit(None).cast("string").alias("img"),
    )
    profiles_new = profiles.select(*columns).join(handled, "user_id", "left_anti").select(*columns).unionByName(after).unionByName(defaults)
    removed = profiles.select("id", "user_id").join(handled, "user_id", "left_semi").select("id").join(after.select("id"), "id", "left_anti")
    # Saves into profiles that a later request deleted (with their account or alone) do not survive.
    saves = folded.filter("otype = 'save'").select("seq", F.col("pkey").alias("profile_id"), "movie_id").join(
        after.select(F.col("id").alias("profile_id")), "profile_id", "left_semi"
    )
    watchlist_new = (
        watchlist.select("profile_id", "movie_id").join(removed.withColumnRenamed("id", "profile_id"), "profile_id", "left_anti")
        .unionByName(saves.select("profile_id", "movie_id")).distinct()
    )
    outcomes = claim_outcomes.unionByName(nobody).unionByName(folded.filter("otype = 'outcome'").select("seq", F.col("text").alias("reason")))
    return {
        "users": users_new, "profiles": profiles_new, "watchlist": watchlist_new, "claims": claims, "outcomes": outcomes,
        "saves": saves, "dead_users": dead, "removed_profiles": removed,
    }
