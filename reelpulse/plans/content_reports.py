"""Content, catalog, storage and account-document reports over a table root.

Each function takes ``(spark, root)``; parameters default to what the staff
console and the public site ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import casing
from reelpulse.functions.periods import resolve_as_of
from reelpulse.operators import accounts as AC
from reelpulse.operators import catalog as CT
from reelpulse.operators import content as C
from reelpulse.operators import personal_pages as PP
from reelpulse.operators import recommendations as R
from reelpulse.operators import shaping as SH
from reelpulse.operators import storage as ST
from reelpulse.operators import viewing as V
from reelpulse.schemas import MEDIA_BASE_URL
from reelpulse.session import scratch_dir
from reelpulse.sources.countries import COUNTRY_SCHEMA
from reelpulse.sources.requests import request_log
from reelpulse.sources.tables import REPEATED_IDS, Catalog, publish_run, read_published, table_path

# ---------------------------------------------------------------- content


def dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    """The staff dashboard headline row."""
    c = Catalog(spark, root)
    return C.dashboard_stats(c.videos, c.users, c.live_events, c.video_analytics, resolve_as_of(spark))


def catalog_overview(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-wide lifetime totals, account count and overall engagement rate."""
    c = Catalog(spark, root)
    return C.catalog_overview(c.videos, c.users)


def legacy_overview(spark: SparkSession, root: str) -> DataFrame:
    """Legacy headline counts with views counted once per video."""
    c = Catalog(spark, root)
    return C.legacy_overview(c.videos, c.users)


def period_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Views, unique viewers, watch time and mean completion over the last week."""
    c = Catalog(spark, root)
    return C.period_metrics(c.video_analytics, resolve_as_of(spark), "7d")


def views_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily views and unique viewers over the last week."""
    c = Catalog(spark, root)
    return C.views_trend(c.video_analytics, resolve_as_of(spark), "7d")


def engagement_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily likes, shares, views and engagement rate over the last thirty days."""
    c = Catalog(spark, root)
    return C.engagement_trend(c.video_analytics, resolve_as_of(spark), "30d")


def video_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Per video and day over the last thirty days: views, viewers, watch time, completion."""
    c = Catalog(spark, root)
    return C.video_daily_series(c.video_analytics, resolve_as_of(spark), "30d")


def video_geo_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per video and region over the last thirty days: views and viewers."""
    c = Catalog(spark, root)
    return C.video_geo_distribution(c.video_analytics, resolve_as_of(spark), "30d")


def video_device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per video and device type over the last thirty days: views and viewers."""
    c = Catalog(spark, root)
    return C.video_device_breakdown(c.video_analytics, resolve_as_of(spark), "30d")


def completion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per video, all-time history rows per completion band."""
    c = Catalog(spark, root)
    return C.completion_funnel(c.watch_history)


def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per category of published videos: views, likes, shares and engagement rate."""
    return C.category_engagement(Catalog(spark, root).videos)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per category of published videos: count, total and mean views, likes, shares, rate."""
    return C.category_performance(Catalog(spark, root).videos)


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Legacy per-category count and total views of published videos."""
    return C.category_breakdown(Catalog(spark, root).videos)


def top_videos(spark: SparkSession, root: str) -> DataFrame:
    """Top ten published videos by views, likes, shares and likes plus shares."""
    c = Catalog(spark, root)
    return C.top_videos(c.videos, c.video_analytics, 10)


def recent_top_videos(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed videos published in the last seven days."""
    c = Catalog(spark, root)
    return C.recent_top_videos(c.videos, c.video_analytics, resolve_as_of(spark), 7, 10)


def video_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested analytics record per catalog video."""
    c = Catalog(spark, root)
    return C.video_report(c.videos, c.video_analytics, c.watch_history, resolve_as_of(spark), "30d")


def lookup_videos(spark: SparkSession, root: str) -> DataFrame:
    """The public detail lookup for every video people comment on."""
    c = Catalog(spark, root)
    return C.lookup_videos(c.videos, c.comments.select(F.col("video_id").alias("id")))


def lookup_admins(spark: SparkSession, root: str) -> DataFrame:
    """The staff behind the change log."""
    c = Catalog(spark, root)
    return C.lookup_admins(c.admins, c.change_requests.select(F.col("actor_id").alias("id")))


def admin_video_list(spark: SparkSession, root: str) -> DataFrame:
    """The staff catalog list filtered to the music category, page 1."""
    c = Catalog(spark, root)
    return C.admin_video_list(c.videos, c.admins, category="music", page=1, limit=20)


# ---------------------------------------------------------------- shapes


def video_api_view(spark: SparkSession, root: str) -> DataFrame:
    """The catalog in its public API shape."""
    return SH.video_api_view(Catalog(spark, root).videos)


def video_storage_view(spark: SparkSession, root: str) -> DataFrame:
    """The API-shaped catalog converted back to its stored form."""
    return SH.video_storage_view(video_api_view(spark, root))


def camelize_keys(spark: SparkSession, root: str) -> DataFrame:
    """The nested per-video report with every field renamed to camelCase."""
    return casing.camelize_keys(video_report(spark, root))


def snakeify_keys(spark: SparkSession, root: str) -> DataFrame:
    """The API-shaped catalog renamed back to snake_case."""
    return casing.snakeify_keys(video_api_view(spark, root))


# ---------------------------------------------------------------- public catalog


def featured_videos(spark: SparkSession, root: str) -> DataFrame:
    """The five hero videos of the home page."""
    return CT.featured_videos(Catalog(spark, root).videos, 5)


def browse_home(spark: SparkSession, root: str) -> DataFrame:
    """The public home page: ten shelves in order, one row per (shelf, position)."""
    return CT.browse_home(Catalog(spark, root).videos, "home")


def shelf_latest(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen newest published videos."""
    return CT.shelf_latest(Catalog(spark, root).videos, 18)


def list_published(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 of the public listing with total and page counts."""
    return CT.list_published(Catalog(spark, root).videos, page=2, limit=20)


def list_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Page 1 of the public listing for the comedy category."""
    return CT.list_by_category(Catalog(spark, root).videos, "comedy", page=1, limit=20)


def search_videos(spark: SparkSession, root: str) -> DataFrame:
    """Public search for 'river', page 1."""
    return CT.search_videos(Catalog(spark, root).videos, "river", page=1, limit=20)


def browse_category(spark: SparkSession, root: str) -> DataFrame:
    """The ten category browse pages, three shelves each."""
    return CT.browse_category(Catalog(spark, root).videos)


def browse_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The per-region home page as it is stored, generated at the report clock."""
    return CT.browse_snapshot(Catalog(spark, root).videos, CT.HOME_REGIONS, resolve_as_of(spark), 3600)


# ---------------------------------------------------------------- storage


def read_countries(spark: SparkSession, root: str) -> DataFrame:
    """The service's country list: code, English name, native name; rows without a code are left out."""
    return spark.read.schema(COUNTRY_SCHEMA).parquet(table_path(root, "countries")).where("iso_3166_1 IS NOT NULL")


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """The first hundred thumbnails in the media bucket and whether more remain."""
    return ST.list_objects(Catalog(spark, root).asset_objects, "thumbnails/", 100)


def check_objects(spark: SparkSession, root: str) -> DataFrame:
    """For every media key the catalog uses, whether it exists in the bucket."""
    c = Catalog(spark, root)
    return ST.check_objects(c.videos, c.asset_objects)


def storage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes under videos/, thumbnails/ and in total."""
    return ST.storage_stats(Catalog(spark, root).asset_objects)


def unused_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects in the media bucket that no video or live event refers to."""
    c = Catalog(spark, root)
    return ST.unused_objects(c.asset_objects, c.videos, c.live_events, MEDIA_BASE_URL)


# ---------------------------------------------------------------- recommendations


def similar_videos(spark: SparkSession, root: str) -> DataFrame:
    """For every published video the ten others whose viewers overlap most with its own."""
    c = Catalog(spark, root)
    return R.similar_videos(c.watch_history, c.videos)


def run_recommendations(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the similar videos and, from them, every profile's shelf; tables of an earlier run there are replaced."""
    c = Catalog(spark, root)
    written = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("similar_videos", "recommended_videos")}

    def replace(rows: DataFrame, path: str) -> DataFrame:
        rows.withColumn("shelf", F.lit("you_may_like")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).options(**REPEATED_IDS).partitionBy("shelf").parquet(path)
        return spark.read.parquet(path).drop("shelf")

    similar = replace(R.similar_videos(c.watch_history, c.videos), written["similar_videos"])
    replace(R.recommend_videos(c.watch_history, similar), written["recommended_videos"])
    return written


def recommend_videos(spark: SparkSession, root: str) -> DataFrame:
    """Up to eighteen unseen videos for every profile, written as a shelf table in a fresh folder and read back."""
    written = run_recommendations(spark, root, scratch_dir(spark, "recommendations"))
    return spark.read.parquet(written["recommended_videos"]).drop("shelf")


def personal_home_pages(spark: SparkSession, root: str) -> DataFrame:
    """Titles to continue, suggestions and the saved list of every viewer profile, published as one table and read back.

    The table lies where the setting ``reelpulse.personal_pages`` says, else in a fresh folder; each run replaces the last one's pages.
    """
    c = Catalog(spark, root)
    path = spark.conf.get("reelpulse.personal_pages", None) or scratch_dir(spark, "personal-pages")
    publish_run(PP.personal_home_pages(c.profiles, c.watch_history, c.videos, c.watchlist, recommend_videos(spark, root)), path)
    return read_published(spark, path)


def trending_videos(spark: SparkSession, root: str) -> DataFrame:
    """In each region the eighteen published videos whose audience grew most since the week before."""
    c = Catalog(spark, root)
    return V.trending_videos(c.playback_events, c.videos, resolve_as_of(spark))


# ---------------------------------------------------------------- account documents


def user_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each account with its ordered profiles in the legacy document shape."""
    c = Catalog(spark, root)
    return AC.user_documents(c.users, c.profiles)


def run_flatten_user_documents(spark: SparkSession, docs: DataFrame, out_dir: str) -> dict[str, str]:
    """Split account documents into ``users``, ``profiles`` and ``watchlist`` tables written under ``out_dir``."""
    written = {}
    for name, df in AC.flatten_user_documents(docs).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = path
    return written


def flatten_user_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents built from the stored tables (watch lists included), split back into tables and read back as rows."""
    c = Catalog(spark, root)
    docs = AC.user_documents(c.users, c.profiles, c.watchlist)
    written = run_flatten_user_documents(spark, docs, scratch_dir(spark, "flattened"))
    return AC.flattened_rows({name: spark.read.parquet(path) for name, path in written.items()})


def profile_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's saved titles, newest first."""
    c = Catalog(spark, root)
    return AC.profile_watchlist(c.profiles, c.watchlist)


def request_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per kind in the change log (a quick health view of the feed)."""
    return request_log(Catalog(spark, root).change_requests).groupBy("kind").count()


def write_browse_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Precompute the home page for every region, store it (one folder per region) and read it back.

    Rewrite it after publishing, deleting or featuring changes the catalog;
    only the regions written are replaced.
    """
    path = scratch_dir(spark, "browse-snapshot")
    CT.write_browse_snapshot(browse_snapshot(spark, root), path)
    return CT.read_browse_snapshot(spark, path)
