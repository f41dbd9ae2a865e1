from __future__ import annotations

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import personal_pages, recommendations
from reelpulse.sources.tables import publish_run
from tests.test_viewing_and_loading import table


def rows_exchanged(df) -> int:
    """Rows that the finished run of ``df`` sent between tasks."""
    def walk(plan) -> int:
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return walk(plan.plan())
        sent = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
        return sent + sum(walk(plan.children().apply(i)) for i in range(plan.children().size()))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


@pytest.fixture()
def large_tables(spark):
    """Joins as they run on tables too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def history_of(spark, watched: dict[str, list[int]]):
    rows = [dict(id=f"{p}-{v}", profile_id=p, video_id=f"v{v:03}") for p, seen in watched.items() for v in seen]
    numbers = sorted({v for seen in watched.values() for v in seen})
    return table(spark, "watch_history", rows), table(spark, "videos", [dict(id=f"v{v:03}", status="published") for v in numbers])


def test_similar_videos_move_no_row_for_each_pair(spark):
    history, videos = history_of(spark, {"a": range(400), "b": range(200, 600)})  # 159,600 pairs
    assert rows_exchanged(recommendations.similar_videos(history, videos)) < 20_000


def test_similar_videos_in_parts_equal_plain_counting(spark, monkeypatch):
    watched = {f"p{i}": [v for v in range(60) if (v * 7 + i * i) % (i % 5 + 2) == 0] for i in range(12)}
    audience = {v: {p for p, seen in watched.items() if v in seen} for v in range(60)}
    near: dict[int, list] = {}
    for a, b in combinations(range(60), 2):
        if shared := len(audience[a] & audience[b]):
            for x, y in ((a, b), (b, a)):
                near.setdefault(x, []).append((-shared / len(audience[a] | audience[b]), y, shared))
    want = {(f"v{a:03}", n, f"v{b:03}", shared, -s) for a, found in near.items() for n, (s, b, shared) in enumerate(sorted(found)[:10], 1)}
    for rows in (recommendations.ROWS, 100):
        monkeypatch.setattr(recommendations, "ROWS", rows)
        assert set(map(tuple, recommendations.similar_videos(*history_of(spark, watched)).collect())) == want


def test_recommendations_move_a_list_for_each_watched_video(spark):
    history, _ = history_of(spark, {f"p{i}": range(i, i + 20) for i in range(100)})
    similar = spark.createDataFrame(
        [(f"v{a:03}", r, f"v{(a + r) % 120:03}", 5, 0.5) for a in range(120) for r in range(1, 11)],
        "video_id string, rank bigint, similar_video_id string, shared_viewers bigint, similarity double",
    )
    found = recommendations.recommend_videos(history, similar)
    assert rows_exchanged(found) < 15_000  # 20,000 votes
    first = [(r.video_id, r.votes, r.shared_viewers) for r in found.where("profile_id = 'p0'").orderBy("rank").collect()]
    assert first == [(f"v{20 + i:03}", 10 - i, 50 - 5 * i) for i in range(10)]


def test_the_history_moves_once_to_meet_what_its_videos_list(spark, large_tables):
    history, _ = history_of(spark, {f"p{i}": range(100) for i in range(100)})
    similar = spark.createDataFrame([("v000", 1, "v100", 5, 0.5)], "video_id string, rank bigint, similar_video_id string, shared_viewers bigint, similarity double")
    found = recommendations.recommend_videos(history, similar)
    assert rows_exchanged(found) < 12_000  # 10,000 views, then a row for each of 100 profiles
    assert {(r.video_id, r.rank, r.votes, r.shared_viewers) for r in found.collect()} == {("v100", 1, 1, 5)} and found.count() == 100


def test_the_public_shelf_moves_as_one_list_for_each_profile(spark, large_tables):
    history, videos = history_of(spark, {"a": range(18), "b": range(3)})
    viewers = spark.createDataFrame([(p,) for p in ["a", "b", *map(str, range(300))]], "profile_id string")
    none = spark.createDataFrame([], "profile_id string, rank bigint, video_id string, votes bigint, shared_viewers bigint")
    shelf = personal_pages.you_may_like(viewers, history, videos, none)
    assert rows_exchanged(shelf) < 2_000  # 5,400 items
    found = {p: [r.position for r in shelf.where(f"profile_id = '{p}'").orderBy("position").collect()] for p in ("a", "b", "7")}
    assert found == {"a": [], "b": list(range(1, 16)), "7": list(range(1, 19))}


def test_repeated_ids_are_stored_once_in_a_file(spark, tmp_out):
    rows = spark.range(0, 400_000, 1, 1).select(F.md5((F.hash("id") % 25_000).cast("string")).alias("video_id"))
    publish_run(rows, f"{tmp_out}/pages")
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{tmp_out}/pages") for f in names]
    assert sum(map(os.path.getsize, files)) < 5_000_000  # 14 MB in full
