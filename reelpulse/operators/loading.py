"""Load raw exports into a consistent store: parents first, and only rows that keep the declared rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.schemas import CHECKS, FOREIGN_KEYS, NOT_NULL, UNIQUE_KEYS

# Every table comes after the tables that it refers to.
LOAD_ORDER = [
    "admins", "users", "profiles", "videos", "live_events", "watchlist", "video_analytics", "watch_history", "comments",
]


def refused_rows(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``id`` and ``reason`` of the rows of table ``name`` that can't be loaded.

    The first reason that holds counts: ``not_null``, ``check``,
    ``foreign_key`` (no such row among the admitted ``parents``), ``unique``
    (a row that passes the other rules has the same key and a smaller id). A
    null reference passes, and a key that holds a null collides with nothing.
    """
    no = F.lit(False)
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL.get(name, [])], no)
    wrong = reduce(lambda a, b: a | b, [~F.col(c).isin(allowed) for t, c, allowed in CHECKS if t == name], no)
    keys = [key for table, key in UNIQUE_KEYS if table == name]
    edges = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == name]
    used = dict.fromkeys([c for key in keys for c in key] + [c for c, _ in edges])
    reason = F.when(missing, "not_null").when(F.coalesce(wrong, no), "check")
    judged = rows.select("id", *used, reason.alias("reason"))
    for column, parent in edges:
        known = parents[parent].select(F.col("id").alias(column), F.lit(True).alias("_known"))
        orphan = F.col(column).isNotNull() & F.col("_known").isNull()
        judged = judged.join(known, column, "left").withColumn("reason", F.coalesce("reason", F.when(orphan, "foreign_key"))).drop("_known")
    taken = None
    for key in keys:
        whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key], F.col("reason").isNull())
        passing = judged.where(whole)
        first = passing.groupBy(*key).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        later = passing.join(first, key).where(F.col("id") > F.col("_first")).select("id")
        taken = later if taken is None else taken.unionByName(later)
    refused = judged.where("reason IS NOT NULL").select("id", "reason")
    return refused if taken is None else refused.unionByName(taken.distinct().select("id", F.lit("unique").alias("reason")))
