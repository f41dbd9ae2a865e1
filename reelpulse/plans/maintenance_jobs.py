"""Table-maintenance jobs: apply the change-request log to a snapshot of the store.

:func:`run_job` runs a job and writes every output (new snapshots, rejects,
audit rows) to new folders under an output location, children before
parents, so a reader never sees a child snapshot pointing at a parent row
that is already gone. Each ``<name>(spark, root)`` runs its job into a fresh
folder under the shared checkpoint location and returns the per-request
outcome or report it wrote. :func:`job_outputs` gives the unwritten
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.periods import resolve_as_of
from reelpulse.operators import account_changes as AC
from reelpulse.operators import account_merge as AM
from reelpulse.operators import catalog as CT
from reelpulse.operators import catalog_changes as CC
from reelpulse.operators import change_log as CL
from reelpulse.operators import loading as LD
from reelpulse.operators import quality as Q
from reelpulse.schemas import KEYED_TABLES, MEDIA_BASE_URL
from reelpulse.session import scratch_dir
from reelpulse.sources.tables import Catalog, read_or_none

# Write order: children first, so parents are replaced last.
WRITE_ORDER = [
    "comments", "watch_history", "video_analytics", "watchlist", "featured_content", "profiles", "videos",
    "users", "admins", "audit", "rejects", "warnings", "violations", "outcome", "report", "records", "new_videos",
    "publishes",
]

# Tables that the change-request log is applied to.
REPLAYED = ["admins", "users", "profiles", "watchlist", "videos", "video_analytics", "watch_history", "comments"]


def job_outputs(spark: SparkSession, root: str, name: str) -> dict[str, DataFrame]:
    """All outputs of maintenance job ``name`` over the tables under ``root``."""
    c = Catalog(spark, root)
    cr = c.change_requests
    jobs = {
        "register_users": lambda: AC.register_users(c.users, c.profiles, cr),
        "update_user_emails": lambda: AC.update_user_emails(c.users, cr),
        "delete_users": lambda: AC.delete_users(c.users, c.profiles, c.watchlist, c.watch_history, c.comments, cr),
        "append_profiles": lambda: AC.append_profiles(c.users, c.profiles, cr),
        "patch_profiles": lambda: AC.patch_profiles(c.profiles, cr),
        "delete_and_reindex_profiles": lambda: AC.delete_and_reindex_profiles(
            c.profiles, c.watchlist, c.watch_history, c.comments, cr
        ),
        "upsert_watchlist": lambda: AC.upsert_watchlist(c.profiles, c.watchlist, cr),
        "ingest_video_uploads": lambda: CC.ingest_video_uploads(c.videos, cr, MEDIA_BASE_URL),
        "read_upload_payloads": lambda: CC.read_upload_payloads(cr),
        "create_videos": lambda: CC.create_videos(c.videos, cr),
        "patch_videos": lambda: CC.patch_videos(c.videos, cr),
        "publish_videos": lambda: CC.publish_videos(c.videos, cr),
        "delete_videos": lambda: CC.delete_videos(c.admins, c.videos, c.video_analytics, c.watch_history, c.comments, cr),
        "upsert_featured": lambda: CC.upsert_featured(None, c.videos, cr),
        "record_admin_logins": lambda: CC.record_admin_logins(c.admins, cr),
        "register_admins": lambda: CC.register_admins(c.admins, cr),
        "backfill_orientation": lambda: CC.backfill_orientation(c.videos),
        "seed_categories": lambda: {"categories": CC.seed_categories(c.videos), "sections": CC.seed_sections(spark)},
        "publish_due_videos": lambda: CC.publish_due_videos(c.videos, cr, MEDIA_BASE_URL, resolve_as_of(spark)),
        "merge_duplicate_accounts": lambda: AM.merge_duplicate_accounts(c.users, c.profiles, c.watchlist, c.watch_history, c.comments),
        "replay_change_log": lambda: CL.replay_change_log({t: c.table(t) for t in REPLAYED}, cr, MEDIA_BASE_URL),
        "reload_catalog": lambda: CC.reload_catalog(c.videos, c.video_analytics, c.watch_history, c.comments, None, "test"),
    }
    return jobs[name]()


# Tables that jobs with deletions report on, parents first.
CASCADES = ["users", "profiles", "watchlist", "videos", "video_analytics", "watch_history", "comments"]

# Jobs whose accepted requests change what the public home page shows, and the output that says so.
PAGE_CHANGES = {
    "ingest_video_uploads": "publishes",
    "publish_videos": "audit",
    "delete_videos": "audit",
    "upsert_featured": "featured_content",
    "publish_due_videos": "publishes",
}


def run_job(
    spark: SparkSession, root: str, name: str, out_dir: str, audit_log: str | None = None,
    browse_snapshot: str | None = None,
) -> dict[str, str]:
    """Run job ``name`` and write each output to ``<out_dir>/<output>``; returns the written locations.

    ``out_dir`` must be a new folder: snapshots are never written over their
    inputs. With ``audit_log``, the job's audit rows are also appended to that
    shared log once the snapshots are written. With ``browse_snapshot``, the
    stored home pages are marked stale when the job published, deleted,
    featured or uploaded-as-published anything.
    """
    outputs = job_outputs(spark, root, name)
    written = {}

    report = outputs.pop("report", None)  # counted from the written tables, so that no deletion is worked out twice
    for key in WRITE_ORDER + sorted(set(outputs) - set(WRITE_ORDER)):
        if key in outputs:
            path = f"{out_dir.rstrip('/')}/{key}"
            outputs[key].write.mode("errorifexists").parquet(path)
            written[key] = path
    if report is not None:
        c = Catalog(spark, root)
        tables = [t for t in CASCADES if t in written]
        written["report"] = f"{out_dir.rstrip('/')}/report"
        Q.removal_report([(t, c.table(t), spark.read.parquet(written[t])) for t in tables]).write.mode("errorifexists").parquet(written["report"])
    if audit_log and "audit" in written:
        CC.append_audit(spark.read.parquet(written["audit"]), audit_log)
        written["audit_log"] = audit_log
    signal = PAGE_CHANGES.get(name)
    if browse_snapshot and signal in written and not spark.read.parquet(written[signal]).isEmpty():
        CT.mark_browse_stale(spark, browse_snapshot, resolve_as_of(spark))
        written["browse_stale"] = browse_snapshot
    return written


def _main_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Run job ``name`` into a fresh folder under the shared checkpoint location and read back its outcome.

    Every output (snapshots, rejects, audit rows) is written; the returned
    outcome is read from what was written, so it is exactly what the job
    stored and its lineage ends at the files.
    """
    work = scratch_dir(spark, name)
    pages = spark.conf.get("reelpulse.home_pages", f"{work}/home_pages") if name in PAGE_CHANGES else None
    written = run_job(spark, root, name, work, browse_snapshot=pages)
    main = next(k for k in ("outcome", "report", "records") if k in written)
    return spark.read.parquet(written[main])


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Run the signup job; returns one outcome row per signup request."""
    return _main_output(spark, root, "register_users")


def update_user_emails(spark: SparkSession, root: str) -> DataFrame:
    """Run the email-change job; returns every account's final email."""
    return _main_output(spark, root, "update_user_emails")


def delete_users(spark: SparkSession, root: str) -> DataFrame:
    """Run the account-deletion job; returns rows removed per table."""
    return _main_output(spark, root, "delete_users")


def append_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Run the add-profile job; returns the profiles created."""
    return _main_output(spark, root, "append_profiles")


def patch_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Run the profile-edit job; returns every profile's final name and image."""
    return _main_output(spark, root, "patch_profiles")


def delete_and_reindex_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Run the profile-deletion job; returns every surviving profile's index."""
    return _main_output(spark, root, "delete_and_reindex_profiles")


def upsert_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Run the save-title job; returns the resulting saved titles."""
    return _main_output(spark, root, "upsert_watchlist")


def ingest_video_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Run the upload job; returns one outcome row per upload request."""
    return _main_output(spark, root, "ingest_video_uploads")


def read_upload_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Run the upload-parsing job; returns the typed payload of every upload request."""
    return _main_output(spark, root, "read_upload_payloads")


def create_videos(spark: SparkSession, root: str) -> DataFrame:
    """Run the create-video job; returns one outcome row per create request."""
    return _main_output(spark, root, "create_videos")


def patch_videos(spark: SparkSession, root: str) -> DataFrame:
    """Run the video-patch job; returns every video's final patchable fields."""
    return _main_output(spark, root, "patch_videos")


def publish_videos(spark: SparkSession, root: str) -> DataFrame:
    """Run the publish job; returns every video's status and publish time."""
    return _main_output(spark, root, "publish_videos")


def delete_videos(spark: SparkSession, root: str) -> DataFrame:
    """Run the video-deletion job; returns rows removed per table."""
    return _main_output(spark, root, "delete_videos")


def upsert_featured(spark: SparkSession, root: str) -> DataFrame:
    """Run the featuring job; returns the placement table."""
    return _main_output(spark, root, "upsert_featured")


def record_admin_logins(spark: SparkSession, root: str) -> DataFrame:
    """Run the login job; returns every staff member's last login."""
    return _main_output(spark, root, "record_admin_logins")


def register_admins(spark: SparkSession, root: str) -> DataFrame:
    """Run the staff-registration job; returns one outcome row per request."""
    return _main_output(spark, root, "register_admins")


def backfill_orientation(spark: SparkSession, root: str) -> DataFrame:
    """Run the orientation migration; returns each video's new values."""
    return _main_output(spark, root, "backfill_orientation")


def reload_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Run the catalog reload for the 'test' marker; returns rows removed per table."""
    return _main_output(spark, root, "reload_catalog")


def seed_categories(spark: SparkSession, root: str) -> DataFrame:
    """Fill the category and home-page section lookups in a fresh folder; returns the categories."""
    written = run_job(spark, root, "seed_categories", scratch_dir(spark, "seed_categories"))
    return spark.read.parquet(written["categories"]).select("slug", "name", "nav_order", "from_catalog")


def publish_due_videos(spark: SparkSession, root: str) -> DataFrame:
    """Publish the scheduled videos whose time has come; returns what became of every scheduled video."""
    return _main_output(spark, root, "publish_due_videos")


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts that share an address; returns one row per surviving account."""
    return _main_output(spark, root, "merge_duplicate_accounts")


def replay_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole request log to all tables; returns the rows of each table before and after."""
    written = run_job(spark, root, "replay_change_log", scratch_dir(spark, "replay"))
    c = Catalog(spark, root)
    counts = None
    for name in [*REPLAYED, "featured_content"]:  # placements start empty
        before = c.table(name) if name in REPLAYED else spark.read.parquet(written[name]).limit(0)
        n = F.count(F.lit(1))
        row = spark.read.parquet(written[name]).agg(n.alias("rows_after")).select(F.lit(name).alias("table_name"), before.agg(n).scalar().alias("rows_before"), "rows_after")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Append the accepted staff requests to the activity log and return it.

    The log lies where the setting ``reelpulse.activity_log`` says, else in a fresh folder.
    """
    c = Catalog(spark, root)
    path = spark.conf.get("reelpulse.activity_log", scratch_dir(spark, "activity"))
    entries = CL.staff_activity(c.videos, c.admins, c.change_requests, MEDIA_BASE_URL)
    CL.append_activity(entries, read_or_none(spark, path), path)
    return spark.read.parquet(path).select(*entries.columns)


def validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the store's declared rules across its tables, written as a report and read back."""
    c = Catalog(spark, root)
    path = scratch_dir(spark, "violations")
    Q.validate_constraints({t: c.table(t) for t in KEYED_TABLES}).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every child row whose foreign key matches no parent."""
    c = Catalog(spark, root)
    return Q.orphan_rows({t: c.table(t) for t in KEYED_TABLES})


def run_load_exports(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the admitted rows of every table to ``<table>`` and the others, with the reason, to ``refused/<table>``.

    Tables are judged in an order in which parents come first, each against the parents as they were admitted.
    """
    c, out = Catalog(spark, root), out_dir.rstrip("/")
    written, admitted = {}, {}
    for name in LD.LOAD_ORDER:
        rows = c.table(name)
        written |= {name: f"{out}/{name}", f"refused/{name}": f"{out}/refused/{name}"}
        rows.join(LD.refused_rows(name, rows, admitted), "id").write.mode("errorifexists").parquet(written[f"refused/{name}"])
        refused = spark.read.parquet(written[f"refused/{name}"]).select("id")
        rows.join(refused, "id", "left_anti").write.mode("errorifexists").parquet(written[name])
        admitted[name] = spark.read.schema(rows.schema).parquet(written[name])
    return written


def load_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load the exports into a consistent store in a fresh folder; returns each refused row with the reason."""
    written = run_load_exports(spark, root, scratch_dir(spark, "load"))
    refused = None
    for name in LD.LOAD_ORDER:
        rows = spark.read.parquet(written[f"refused/{name}"]).select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "reason")
        refused = rows if refused is None else refused.unionByName(rows)
    return refused
