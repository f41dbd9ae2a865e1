"""What to watch next, from what viewers of the same videos watched.

``similar_videos`` compares the audiences of videos exactly: every pair with a
common viewer is counted, but a pair is never a row of its own. The videos are
dealt out to ``BLOCKS`` blocks; a block's task gets what each viewer of its
videos watched as one list and counts there how often every other video comes
up. So the data that moves grows with the history, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.catalog import published
from reelpulse.operators.common import number_within_groups

BLOCKS = 48
ROWS = 5_000_000  # history rows that one task compares with, about; above it each block's work is cut into parts

PROFILES = 1_000  # profiles whose votes are counted at once

NEAREST = pa.schema([("number", pa.int32()), ("other", pa.int32()), ("shared_viewers", pa.int64()), ("similarity", pa.float64())])


def numbered(ids: DataFrame) -> DataFrame:
    """``ids``, one row per ``video_id``, with a ``number`` from 1 in the order of ``video_id``."""
    return number_within_groups(ids, [], ["video_id"], "number").withColumn("number", F.col("number").cast("int"))


def views(history: DataFrame) -> DataFrame:
    """Who watched what, each pair once, dealt out by video: a join by ``video_id`` then moves nothing again."""
    return history.select("profile_id", "video_id").dropna().repartition("video_id").distinct()


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and where each list begins and the last one ends."""
    lists = pa.concat_arrays(column.chunks)
    ends = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), ends - ends[0]


def nearest(k: int) -> Callable[[pa.Table], pa.Table]:
    """For each video in ``own`` the ``k`` in ``watched`` with the most similar audience; a row holds one viewer's lists."""

    def find(viewers: pa.Table) -> pa.Table:
        (own, own_ends), (watched, ends) = _lists(viewers["own"]), _lists(viewers["watched"])
        audience = np.zeros(max(own.max(), watched.max()) + 1, np.int64)
        audience[own], audience[watched] = _lists(viewers["own_audience"])[0], _lists(viewers["audience"])[0]
        order = np.argsort(own, kind="stable")
        numbers, first = np.unique(own[order], return_index=True)
        seen_by = np.split(np.repeat(np.arange(viewers.num_rows), np.diff(own_ends))[order], first[1:])
        found = []
        for number, rows in zip(numbers, seen_by, strict=True):
            together = np.concatenate([watched[ends[r] : ends[r + 1]] for r in rows])
            if len(together) > len(audience) // 8:  # then counting is faster than sorting
                counts = np.bincount(together)
                other = np.flatnonzero(counts)
                shared = counts[other]
            else:
                other, shared = np.unique(together, return_counts=True)
            other, shared = other[other != number], shared[other != number]
            similarity = shared / (audience[number] + audience[other] - shared)
            if len(other) > k:
                near = similarity >= np.partition(similarity, -k)[-k]
                other, shared, similarity = other[near], shared[near], similarity[near]
            best = np.lexsort((other, -similarity))[:k]
            found.append((np.full(len(best), number), other[best], shared[best], similarity[best]))
        columns = [np.concatenate(values) for values in zip(*found, strict=True)]
        return pa.table([c.astype(f.type.to_pandas_dtype()) for c, f in zip(columns, NEAREST, strict=True)], schema=NEAREST)

    return find


def similar_videos(history: DataFrame, videos: DataFrame, k: int = 10) -> DataFrame:
    """For each published video the ``k`` others whose audience overlaps most with its own.

    ``similarity`` is the number of common viewers over the number of viewers
    of either video. Ties go to the smaller id. Videos without a common viewer have no rows.
    """
    ids = numbered(published(videos).select(F.col("id").alias("video_id")).dropna().distinct()).select("number", "video_id")
    parts = -(-(history.count() or 1) // ROWS)

    seen = views(history).withColumn("audience", F.count(F.lit(1)).over(Window.partitionBy("video_id")).cast("int")).join(ids, "video_id")
    viewers = seen.groupBy("profile_id").agg(F.collect_list(F.struct("number", "audience")).alias("all")).where(F.size("all") > 1)
    dealt = viewers.select("all", F.explode(F.array_distinct(F.transform("all", lambda v: v.number % BLOCKS))).alias("block")).select(
        "all", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    )
    own = F.filter("all", lambda v: v.number % BLOCKS == F.col("block"))
    watched = F.filter("all", lambda v: F.floor(v.number / BLOCKS) % parts == F.col("part")) if parts > 1 else F.col("all")
    rows = dealt.select("block", "part", own.alias("o"), watched.alias("w")).where(F.size("w") > 0).select(
        "block", "part", F.col("o.number").alias("own"), F.col("o.audience").alias("own_audience"),
        F.col("w.number").alias("watched"), F.col("w.audience").alias("audience"),
    )
    found = rows.repartition(BLOCKS * parts, "block", "part").groupBy("block", "part").applyInArrow(
        nearest(k), "number int, other int, shared_viewers bigint, similarity double"
    )
    best = Window.partitionBy("number").orderBy(F.col("similarity").desc(), "other")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(ids, "number").join(ids.toDF("other", "similar_video_id"), "other").select(
        "video_id", F.col("rank").cast("bigint"), "similar_video_id", "shared_viewers", "similarity"
    )


def most_voted(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each profile, a row with all that its watched videos list, the ``k`` best numbers; a watched one has -1 in ``shared``."""

    def count(profiles: pa.RecordBatch) -> pa.RecordBatch:
        (other, ends), (shared, _) = (_lists(pa.chunked_array([profiles[c]])) for c in ("other", "shared"))
        row = np.repeat(np.arange(profiles.num_rows), np.diff(ends))
        order = np.lexsort((other, row))
        row, other, shared = row[order], other[order], shared[order].astype(np.int64)
        first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (other[1:] != other[:-1])])
        votes, viewers = np.diff(np.r_[first, len(row)]), np.add.reduceat(shared, first)
        unseen = np.minimum.reduceat(shared, first) >= 0
        row, other, votes, viewers = row[first][unseen], other[first][unseen], votes[unseen], viewers[unseen]
        order = np.lexsort((other, -viewers, -votes, row))
        rank = np.arange(len(row)) - np.searchsorted(row, row) + 1  # rows stay in their order
        best = order[rank <= k]
        return pa.RecordBatch.from_arrays(
            [profiles["profile_id"].take(pa.array(row[best])), pa.array(rank[rank <= k]), pa.array(other[best]), pa.array(votes[best]), pa.array(viewers[best])],
            ["profile_id", "rank", "number", "votes", "shared_viewers"],
        )

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start in range(0, batch.num_rows, PROFILES):
                yield count(batch.slice(start, PROFILES))

    return batches


def recommend_videos(history: DataFrame, similar: DataFrame, k: int = 18) -> DataFrame:
    """Up to ``k`` unseen videos for every profile, from the :func:`similar_videos` rows of all that it has watched.

    Each watched video that lists a candidate is a vote for it; ties go to more
    shared viewers, then to the smaller id. Profiles with fewer candidates have fewer rows.
    """
    ids = numbered(similar.select("video_id").union(similar.select("similar_video_id")).distinct())
    others = ids.toDF("similar_video_id", "other")
    # Every video also lists itself, with -1 viewers: that marks it as watched.
    listed = similar.join(others, "similar_video_id").select("video_id", "other", F.col("shared_viewers").cast("int").alias("shared"))
    lists = listed.unionByName(ids.select("video_id", F.col("number").alias("other"), F.lit(-1).alias("shared"))).groupBy("video_id").agg(
        F.collect_list(F.struct("other", "shared")).alias("l")
    ).select("video_id", F.col("l.other").alias("other"), F.col("l.shared").alias("shared"))
    # A profile's lists stay lists until its votes are counted: a row for each vote would be ten times as much to sort.
    named = views(history).join(lists, "video_id").select("profile_id", "other", "shared").repartition("profile_id").groupBy("profile_id").agg(
        F.flatten(F.collect_list("other")).alias("other"), F.flatten(F.collect_list("shared")).alias("shared")
    )
    best = named.mapInArrow(most_voted(k), "profile_id string, rank bigint, number int, votes bigint, shared_viewers bigint")
    return best.join(ids, "number").select("profile_id", "rank", "video_id", "votes", "shared_viewers")
