"""Simultaneous viewers, growing audiences, churn, personal pages and the loading of exports, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from reelpulse.operators import churn, personal_pages, viewing
from reelpulse.operators.loading import LOAD_ORDER
from reelpulse.operators.quality import orphan_rows, validate_constraints
from reelpulse.plans import maintenance_jobs
from reelpulse.schemas import SCHEMAS
from reelpulse.sources.tables import publish_run, read_published

NOON = dt.datetime(2025, 12, 1, 12)
AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)


def table(spark, name, rows):
    return spark.createDataFrame([{c: r.get(c) for c in SCHEMAS[name].names} for r in rows], SCHEMAS[name])


def watched(spark, rows):
    return table(spark, "playback_events", [dict(event_id=i, user_id=u, ts=ts, watch_seconds=s, video_id="v") for i, (u, ts, s) in enumerate(rows)])


def plain_peaks(rows):
    """Per hour (peak, earliest moment, users), by looking at every moment at which someone starts."""
    spans = [(u, ts - dt.timedelta(seconds=s), ts) for u, ts, s in rows if s and s > 0]
    out = {}
    hours = {b.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=k) for _, b, _ in spans for k in range(4)}
    for h in hours:
        end = h + dt.timedelta(hours=1)
        here = [(u, max(b, h), min(e, end)) for u, b, e in spans if b < end and e > h]
        if here:
            counts = {m: len({u for u, b, e in here if b <= m < e}) for m in {b for _, b, _ in here}}
            peak = max(counts.values())
            out[h] = (peak, min(m for m, n in counts.items() if n == peak), len({u for u, _, _ in here}))
    return out


def test_concurrent_viewers_equal_a_look_at_every_moment(spark):
    rng = random.Random(3)
    rows = [
        (f"u{rng.randrange(6)}", NOON + dt.timedelta(microseconds=rng.randrange(2 * 3600 * 10**6)), rng.choice([None, -5, 0, 1, 1, 30, 900, 5000]))
        for _ in range(300)
    ]
    got = {r.hour: (r.peak_viewers, r.peak_at, r.viewers) for r in viewing.concurrent_viewers(watched(spark, rows + rows[:50])).collect()}
    assert got == plain_peaks(rows)


def test_viewer_who_leaves_as_another_comes_is_not_counted_with_them(spark):
    rows = [("a", NOON, 60), ("b", NOON + dt.timedelta(seconds=60), 60)]
    assert [(r.hour, r.peak_viewers, r.peak_at) for r in viewing.concurrent_viewers(watched(spark, rows)).orderBy("hour").collect()] == [
        (NOON - dt.timedelta(hours=1), 1, NOON - dt.timedelta(seconds=60)), (NOON, 1, NOON),
    ]
    assert viewing.concurrent_viewers(watched(spark, [])).count() == 0


def test_trending_weeks_include_their_end_and_regions_fold_case(spark):
    week = dt.timedelta(days=7)
    rows = [("a", AS_OF, "kh"), ("a", AS_OF, "KH"), ("b", AS_OF - week + dt.timedelta(microseconds=1), "KH"), ("c", AS_OF - week, "KH"),
            ("d", AS_OF - 2 * week, "KH"), ("e", AS_OF + dt.timedelta(microseconds=1), "KH"), ("f", AS_OF, None)]
    events = table(spark, "playback_events", [dict(event_id=i, user_id=u, ts=ts, region=r, video_id="v") for i, (u, ts, r) in enumerate(rows)])
    videos = table(spark, "videos", [dict(id="v", status="published")])
    assert [tuple(r) for r in viewing.trending_videos(events, videos, AS_OF).collect()] == [("KH", 1, "v", 2, 1, 1)]


def test_churn_estimates_follow_the_past_and_ignore_later_events(spark):
    day = dt.timedelta(days=1)
    users = table(spark, "users", [dict(id=f"{kind}{i}", created_at=AS_OF - 100 * day) for kind in ("busy", "gone") for i in range(100)])
    events = watched(spark, [(f"busy{i}", AS_OF - (7 * w + 1) * day, 60) for i in range(100) for w in range(10)]
                     + [(f"gone{i}", AS_OF - 50 * day, 60) for i in range(99)])
    got = {(r.week_start, r.user_id): r for r in churn.forecast_churn(users, events, AS_OF).collect()}
    assert len(got) == 400
    coming, known = AS_OF, AS_OF - 7 * day
    assert got[coming, "busy1"].churn_probability < 0.2 < 0.8 < got[coming, "gone1"].churn_probability
    assert got[coming, "busy1"].lost is None and got[known, "busy1"].lost is False and got[known, "gone99"].lost is True
    earlier = {r.user_id: r.churn_probability for r in churn.forecast_churn(users, events.where(events.ts <= known), AS_OF).where("lost IS NOT NULL").collect()}
    assert earlier == {u: r.churn_probability for (w, u), r in got.items() if w == known}
    assert churn.forecast_churn(users, events.limit(0), AS_OF).where("churn_probability IS NULL").count() == 0


def test_churn_error_stays_near_that_of_a_constant(spark, data_dir):
    users, events = (spark.read.schema(SCHEMAS[t]).parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("users", "playback_events"))
    figures = churn.forecast_error(churn.forecast_churn(users, events, AS_OF), events, AS_OF).first()
    assert figures.error <= figures.constant_error + 0.01
    assert figures.share_lost / 3 <= figures.mean_probability <= figures.share_lost * 3


def test_loaded_exports_break_no_rule_and_load_again_whole(spark, data_dir, tmp_out):
    written = maintenance_jobs.run_load_exports(spark, f"{data_dir}/odd", f"{tmp_out}/store")
    store = {t: spark.read.parquet(written[t]) for t in LOAD_ORDER}
    assert validate_constraints(store).count() == 0 and orphan_rows(store).count() == 0
    for name, rows in store.items():
        refused = spark.read.parquet(written[f"refused/{name}"])
        assert rows.count() + refused.count() == spark.read.parquet(f"{data_dir}/odd/{name}.parquet").count()
        assert set(refused.columns) == {*SCHEMAS[name].names, "reason"}
        rows.write.parquet(f"{tmp_out}/again/{name}.parquet")
    assert maintenance_jobs.load_exports(spark, f"{tmp_out}/again").count() == 0


def test_profile_without_suggestions_gets_the_public_shelf_without_seen_videos(spark):
    profiles = table(spark, "profiles", [dict(id="p", is_profile=True), dict(id="q", is_profile=True), dict(id="add", is_profile=False)])
    videos = table(spark, "videos", [dict(id=f"v{i}", title=f"t{i}", status="published") for i in range(4)])
    history = table(spark, "watch_history", [
        dict(id="1", profile_id="p", video_id="v0", completion_percentage=None, last_watched=NOON),
        dict(id="2", profile_id="p", video_id="v1", completion_percentage=Decimal(90), last_watched=NOON),
    ])
    suggested = spark.createDataFrame([("q", 1, "v3")], "profile_id string, rank bigint, video_id string")
    saved = table(spark, "watchlist", [dict(id=str(i), profile_id=p, movie_id=7 + i, title="m", added_at=NOON) for i, p in enumerate(["q", "q", "add"])])
    pages = personal_pages.personal_home_pages(profiles, history, videos, saved, suggested)
    got = {}
    for r in pages.orderBy("position").collect():
        got.setdefault((r.profile_id, r.section_key), []).append(r.item_ref)
    assert sorted(got.pop(("p", "you_may_like"))) == ["v2", "v3"]
    assert got == {("p", "keep_watching"): ["v0"], ("q", "you_may_like"): ["v3"], ("q", "my_list"): ["7", "8"]}


def test_published_run_replaces_the_last_one_even_by_an_empty_table(spark, tmp_out):
    for n in (3, 5, 0):
        publish_run(spark.range(n), f"{tmp_out}/pages")
        assert read_published(spark, f"{tmp_out}/pages").count() == n
