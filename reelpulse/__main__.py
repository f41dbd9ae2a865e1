"""Run one report or job from the command line.

    python -m reelpulse user_metrics --input /data/exports --output /data/reports/user_metrics \\
        --as-of "2025-12-31 23:59:59"

Reports are written as Parquet to ``--output``, which must not exist yet.
Maintenance jobs (``patch_videos``, ``delete_users``, ...) write each of their
outputs (snapshots, rejects, audit rows) to a sub-folder of ``--output``;
the refresh jobs, ``load_exports`` and ``forecast_churn`` write each of their tables likewise.
``--list`` prints every available name.
"""

from __future__ import annotations

import argparse
import sys

from reelpulse.plans import audience_reports, content_reports, maintenance_jobs, stream_jobs

REPORT_MODULES = [audience_reports, content_reports, stream_jobs, maintenance_jobs]
JOBS = {
    "register_users", "update_user_emails", "delete_users", "append_profiles", "patch_profiles",
    "delete_and_reindex_profiles", "upsert_watchlist", "ingest_video_uploads", "read_upload_payloads",
    "create_videos", "patch_videos", "publish_videos", "delete_videos", "upsert_featured", "record_admin_logins",
    "register_admins", "backfill_orientation", "reload_catalog",
    "seed_categories", "publish_due_videos", "merge_duplicate_accounts", "replay_change_log",
}
# Reports that write several tables.
TABLE_JOBS = {
    "refresh_user_metrics": stream_jobs.run_refresh_user_metrics,
    "refresh_video_analytics": stream_jobs.run_refresh_video_analytics,
    "load_exports": maintenance_jobs.run_load_exports,
    "forecast_churn": audience_reports.run_forecast_churn,
}


def _reports() -> dict:
    out = {}
    for m in REPORT_MODULES:
        for name in dir(m):
            fn = getattr(m, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__:
                if name.startswith("run_") or name in {"job_outputs", "refreshed_history"}:
                    continue
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one report or job."""
    ap = argparse.ArgumentParser(prog="reelpulse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("name", nargs="?")
    ap.add_argument("--input", help="folder holding one Parquet table per name")
    ap.add_argument("--output", help="new folder for the results")
    ap.add_argument("--as-of", dest="as_of", help="report clock, e.g. '2025-12-31 23:59:59'")
    ap.add_argument("--audit-log", dest="audit_log", help="shared audit log that jobs append to")
    ap.add_argument("--home-pages", dest="home_pages", help="stored home pages, marked stale or rewritten after changes")
    ap.add_argument("--master", help="Spark master, for runs outside a cluster launcher")
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    reports = _reports()
    if args.list or not args.name:
        print("\n".join(sorted(reports)))
        return 0
    if args.name not in reports or not args.input or not args.output:
        ap.error("a known name, --input and --output are required")
    from reelpulse.session import build_session

    spark = build_session(args.master)
    if args.as_of:
        spark.conf.set("reelpulse.as_of", args.as_of)
    if args.home_pages:
        spark.conf.set("reelpulse.home_pages", args.home_pages)
    if args.name in JOBS:
        written = maintenance_jobs.run_job(spark, args.input, args.name, args.output, args.audit_log, args.home_pages)
        print("\n".join(f"{k}\t{v}" for k, v in written.items()))
    elif args.name in TABLE_JOBS:
        written = TABLE_JOBS[args.name](spark, args.input, args.output)
        print("\n".join(f"{k}\t{v}" for k, v in written.items()))
    else:
        reports[args.name](spark, args.input).write.mode("errorifexists").parquet(args.output)
        print(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
