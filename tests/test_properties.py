"""Properties that hold whatever the data: pages partition a listing, bands add up, partitioning is irrelevant."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelpulse.functions.periods import DEFAULT_AS_OF
from reelpulse.operators import audience as A
from reelpulse.operators import catalog as CT
from reelpulse.operators import content as C
from reelpulse.sources.tables import Catalog
from tests.compare import diff


def test_pages_partition_the_published_listing(spark, data_dir):
    videos = Catalog(spark, f"{data_dir}/sf0.01").videos
    total = CT.published(videos).count()
    limit = 7
    seen = []
    page = 1
    while True:
        rows = CT.list_published(videos, page=page, limit=limit).collect()
        if not rows:
            break
        assert all(r.total_count == total and r.total_pages == -(-total // limit) for r in rows)
        assert [r.position for r in rows] == list(range((page - 1) * limit + 1, (page - 1) * limit + 1 + len(rows)))
        seen += [r.id for r in rows]
        page += 1
    assert len(seen) == len(set(seen)) == total


def test_completion_bands_add_up_to_history_rows(spark, data_dir):
    history = Catalog(spark, f"{data_dir}/odd").watch_history
    bands = C.completion_funnel(history).groupBy("video_id").agg(F.sum("rows").alias("n"))
    rows = history.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
    assert diff([tuple(r) for r in bands.collect()], [tuple(r) for r in rows.collect()], ["video_id", "n"]) == []


def test_watch_buckets_add_up_to_active_accounts(spark, data_dir):
    c = Catalog(spark, f"{data_dir}/sf0.01")
    buckets = A.watch_time_distribution(c.watch_history, c.videos, DEFAULT_AS_OF).agg(F.sum("users")).collect()[0][0]
    active = A.user_counts(c.users, c.watch_history, DEFAULT_AS_OF).collect()[0]["active_users"]
    assert buckets == active


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    c = Catalog(spark, f"{data_dir}/sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = A.user_metrics(c.users, c.profiles, c.watchlist, c.watch_history, c.videos, DEFAULT_AS_OF)
            results.append(([tuple(r) for r in df.collect()], df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(results[0][0], results[1][0], results[0][1]) == []
