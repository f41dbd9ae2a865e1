"""The account change feed against a one-request-at-a-time replay written plainly in Python."""

from __future__ import annotations

import json
import re
from collections import Counter

import duckdb
import pytest

from reelpulse.operators.account_feed import apply_account_changes
from reelpulse.sources.tables import Catalog
from tests.compare import diff

WS = "\\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
EMAIL = re.compile(rf"[^@{WS}]+@[^@{WS}]+\.[^@{WS}]+", re.ASCII)
STRIP = re.compile(rf"^[{WS}]+|[{WS}]+$")


def body_of(raw):
    try:
        b = json.loads(raw)
    except (TypeError, ValueError):
        return {}
    return b if isinstance(b, dict) else {}


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def replay(root):
    """Every request of the account feed, one at a time: the accounts, the profiles and the outcomes."""
    con = duckdb.connect()

    def read(table, columns):
        return con.execute(f"SELECT {columns} FROM read_parquet('{root}/{table}.parquet')").fetchall()

    alive, profs = dict(read("users", "id, email")), {}
    for pid, uid, idx, name, img in read("profiles", "id, user_id, profile_index, name, img"):
        profs.setdefault(uid, {})[idx] = [pid, name, img]
    saved, outcomes, deleted = {}, [], set()
    for pid, mid in read("watchlist", "profile_id, movie_id"):
        saved.setdefault(pid, set()).add(mid)
    reqs = con.execute(
        f"SELECT DISTINCT ON (seq) seq, kind, target_id, body FROM read_parquet('{root}/change_requests.parquet') "
        "WHERE kind IN ('signup','update_email','delete_user','add_profile','patch_profile','delete_profile','save_watchlist') ORDER BY seq"
    ).fetchall()
    emails = Counter(e for e in alive.values() if e is not None)

    def rename(ref, email):
        emails[alive.get(ref)] -= 1
        emails[email] += 1
        alive[ref] = email

    def apply(seq, kind, target, b):
        p = profs.get(target, {})
        if kind == "signup":
            e = as_text(b.get("email"))
            if e is None or not EMAIL.fullmatch(e):
                return "invalid_email"
            if not as_text(b.get("password_hash")):
                return "missing_password"
            if emails[STRIP.sub("", e).lower()] > 0:
                return "email_taken"
            ref = f"seq:{seq}"
            rename(ref, STRIP.sub("", e).lower())
            profs[ref] = {0: [f"{ref}:0", "Add Profile", None], 1: [f"{ref}:1", "kids", None]}
            return "accepted"
        if kind in ("update_email", "delete_user", "add_profile") and target not in alive:
            return "unknown_user"
        if kind == "update_email":
            e = as_text(b.get("email"))
            if not e:
                return "missing_email"
            if emails[e] > 0:
                return "email_taken"
            rename(target, e)
        elif kind == "delete_user":
            emails[alive.pop(target)] -= 1
            deleted.add(target)
            profs.pop(target, None)
        elif kind == "add_profile":
            if b.get("name") is None or b.get("img") is None:
                return "missing_field"
            profs.setdefault(target, {})[max(p) + 1 if p else 0] = [f"seq:{seq}", as_text(b["name"]), as_text(b["img"])]
        else:
            idx = as_int(b.get("profile_index"))
            if idx not in p:
                return "unknown_profile"
            if kind == "patch_profile":
                p[idx][1:] = [as_text(b.get("name")) or p[idx][1], as_text(b.get("img")) or p[idx][2]]
            elif kind == "delete_profile":
                del p[idx]
                moved = {(pos if i > 1 else i): p[i] for pos, i in enumerate(sorted(p))}
                if len(moved) != len(p):
                    return "index_collision"
                profs[target] = moved
            else:
                movie = as_int(b.get("movie_id")) or as_int(b.get("id"))
                if not movie or not (as_text(b.get("title")) or as_text(b.get("name"))):
                    return "missing_field"
                saved.setdefault(p[idx][0], set()).add(movie)
        return "accepted"

    for seq, kind, target, raw in reqs:
        outcomes.append((seq, kind, apply(seq, kind, target, body_of(raw))))
    accounts = []
    for ref, email in alive.items():
        p = profs.get(ref, {})
        accounts.append((ref, email, len(p), max(p) if p else None, sum(len(saved.get(k, ())) for k, *_ in p.values())))
    left = {pid for p in profs.values() for pid, *_ in p.values()}
    stored = {pid for (pid,) in read("profiles", "id")}
    counts = [Counter(pid for pid, uid in read(t, "profile_id, user_id") if uid not in deleted and not (pid in stored and pid not in left)) for t in ("watch_history", "comments")]
    profiles = [
        (pid, ref, idx, name, img, len(saved.get(pid, ())), *(c[pid] for c in counts)) for ref, p in profs.items() for idx, (pid, name, img) in p.items()
    ]
    return {"accounts": accounts, "profiles": profiles, "outcomes": outcomes}


def test_deleting_an_account_removes_its_profiles_and_saved_titles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    c = Catalog(spark, root)
    out = apply_account_changes(c.users, c.profiles, c.watchlist, c.change_requests)
    from pyspark.sql import functions as F

    deleted = (
        c.change_requests.filter(F.col("kind") == "delete_user").select(F.col("target_id").alias("id"))
        .join(c.users.select("id"), "id", "left_semi").distinct()
    )
    assert deleted.count() > 0
    assert out["users"].join(deleted, "id", "left_semi").count() == 0
    assert out["profiles"].join(deleted.withColumnRenamed("id", "user_id"), "user_id", "left_semi").count() == 0
    gone_profiles = c.profiles.join(deleted.withColumnRenamed("id", "user_id"), "user_id", "left_semi").select(
        F.col("id").alias("profile_id")
    )
    assert out["watchlist"].join(gone_profiles, "profile_id", "left_semi").count() == 0
