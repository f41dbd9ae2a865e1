"""Round trips through the file sources and sinks."""

from __future__ import annotations

import datetime as dt
import json
import os

from reelpulse.operators import catalog as CT
from reelpulse.sources.countries import duplicate_country_codes, read_countries
from reelpulse.sources.tables import Catalog


def test_country_list_round_trip(spark, tmp_out):
    # A made-up country list for the test, including a non-Latin native name and a record without a code.
    records = [
        {"iso_3166_1": "KH", "english_name": "Cambodia", "native_name": "កម្ពុជា"},
        {"iso_3166_1": "TH", "english_name": "Thailand", "native_name": None},
        {"english_name": "Nowhere"},
    ]
    path = os.path.join(tmp_out, "countries.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False)
    got = sorted(tuple(r) for r in read_countries(spark, path).collect())
    assert got == [("KH", "Cambodia", "កម្ពុជា"), ("TH", "Thailand", None)]
    assert duplicate_country_codes(read_countries(spark, path)).count() == 0


def test_browse_snapshot_overwrites_only_written_regions(spark, data_dir, tmp_out):
    videos = Catalog(spark, f"{data_dir}/sf0.001").videos
    path = os.path.join(tmp_out, "pages")
    t1 = dt.datetime(2025, 12, 31, 10, 0, 0)
    t2 = dt.datetime(2025, 12, 31, 11, 0, 0)
    CT.write_browse_snapshot(CT.browse_snapshot(videos, ["KH", "TH"], t1), path)
    CT.write_browse_snapshot(CT.browse_snapshot(videos, ["TH"], t2), path)
    rows = {r.region: r for r in CT.read_browse_snapshot(spark, path).collect()}
    assert rows["KH"].generated_at == t1 and rows["TH"].generated_at == t2
    assert rows["TH"].expires_at == t2 + dt.timedelta(hours=1)
    assert [s.section_key for s in rows["TH"].shelves][-1] == "my_list" and len(rows["TH"].shelves) == 11
    live = CT.read_browse_snapshot(spark, path, as_of=t1 + dt.timedelta(minutes=61))
    assert [r.region for r in live.collect()] == ["TH"]


def test_json_records_split_rejects(spark, tmp_out):
    # Made-up payload lines for the test, including a truncated one and a non-object.
    path = os.path.join(tmp_out, "payloads.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"title": "A", "duration": 5}\n{"title": "B"\n["not", "an", "object"]\n\n{"title": "ខ្មែរ"}\n')
    from reelpulse.sources.json_records import read_json_records

    out = read_json_records(spark, path, "title string, duration bigint")
    assert sorted(tuple(r) for r in out["records"].collect()) == [("A", 5), ("ខ្មែរ", None)]
    assert sorted(r.raw for r in out["rejects"].collect()) == ['["not", "an", "object"]', '{"title": "B"']


def test_folder_listing_round_trip(spark, tmp_out):
    from reelpulse.operators.storage import storage_stats
    from reelpulse.sources.objects import list_folder_objects

    bucket = os.path.join(tmp_out, "bucket")
    for key, size in [("videos/a.mp4", 10), ("videos/deep/b.mp4", 0), ("thumbnails/a.jpg", 3), ("tmp/x.bin", 7)]:
        os.makedirs(os.path.dirname(os.path.join(bucket, key)), exist_ok=True)
        with open(os.path.join(bucket, key), "wb") as fh:
            fh.write(b"x" * size)
    objs = list_folder_objects(spark, bucket)
    # The folder reader does not see the zero-byte file; every other object is listed with its size.
    assert sorted((r.key, r.size) for r in objs.collect()) == [
        ("thumbnails/a.jpg", 3), ("tmp/x.bin", 7), ("videos/a.mp4", 10)
    ]
    stats = {r.prefix: (r.objects, r.bytes) for r in storage_stats(objs).collect()}
    assert stats == {"videos/": (1, 10), "thumbnails/": (1, 3), "total": (2, 13)}


def test_seed_rows_skip_existing_keys_and_audit_appends(spark, tmp_out):
    import datetime as dt

    from reelpulse.operators.catalog_changes import append_audit, seed_rows

    table = spark.createDataFrame([("c1", "music", "music")], "id string, name string, slug string")
    rows = spark.createDataFrame(
        [("c2", "music", "m2"), ("c3", "world", "world"), ("c4", None, "none")], "id string, name string, slug string"
    )
    got = sorted(r.id for r in seed_rows(table, rows, [["name"], ["slug"]]).collect())
    assert got == ["c1", "c3", "c4"]
    assert seed_rows(table, table, []).count() == 2
    log = os.path.join(tmp_out, "audit")
    row = [("a1", "adm", "login", "admin", "adm", None, "unknown", dt.datetime(2025, 12, 31, 1, 0, 0))]
    schema = "id string, admin_id string, action string, entity_type string, entity_id string, details string, ip_address string, created_at timestamp_ntz"
    append_audit(spark.createDataFrame(row, schema), log)
    append_audit(spark.createDataFrame(row, schema), log)
    assert spark.read.parquet(log).count() == 2


def test_marking_pages_stale_hides_them_until_rewritten(spark, data_dir, tmp_out):
    import datetime as dt

    videos = Catalog(spark, f"{data_dir}/sf0.001").videos
    path = os.path.join(tmp_out, "pages")
    t1 = dt.datetime(2025, 12, 31, 10, 0, 0)
    CT.write_browse_snapshot(CT.browse_snapshot(videos, ["KH", "TH"], t1), path)
    CT.mark_browse_stale(spark, path, t1 + dt.timedelta(minutes=5), ["KH"])
    now = t1 + dt.timedelta(minutes=10)
    assert [r.region for r in CT.read_browse_snapshot(spark, path, now).collect()] == ["TH"]
    CT.mark_browse_stale(spark, path, t1 + dt.timedelta(minutes=6))
    assert CT.read_browse_snapshot(spark, path, now).count() == 0
    t2 = t1 + dt.timedelta(minutes=8)
    CT.write_browse_snapshot(CT.browse_snapshot(videos, ["KH"], t2), path)
    assert [r.region for r in CT.read_browse_snapshot(spark, path, now).collect()] == ["KH"]


def test_delete_job_marks_pages_stale(spark, data_dir, tmp_out):
    import datetime as dt

    from reelpulse.plans.maintenance_jobs import run_job

    root = f"{data_dir}/sf0.01"
    path = os.path.join(tmp_out, "pages")
    # Generated just before the report clock (when the job marks pages stale) and not yet expired at the read.
    generated = dt.datetime(2025, 12, 31, 23, 30, 0)
    read_at = dt.datetime(2026, 1, 1, 0, 0, 0)
    CT.write_browse_snapshot(CT.browse_snapshot(Catalog(spark, root).videos, ["KH"], generated), path)
    assert CT.read_browse_snapshot(spark, path, read_at).count() == 1
    written = run_job(spark, root, "delete_videos", os.path.join(tmp_out, "job"), browse_snapshot=path)
    assert spark.read.parquet(written["audit"]).count() > 0
    assert written["browse_stale"] == path
    assert CT.read_browse_snapshot(spark, path, read_at).count() == 0
