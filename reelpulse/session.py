"""Spark session settings the jobs rely on, and the shared scratch location.

Jobs never pick a machine-local folder for intermediate or snapshot data:
they use the cluster's shared ``spark.checkpoint.dir`` (read from the
session), and callers pass explicit output locations for results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library expects; a cluster deployment sets them in its defaults.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "reelpulse", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A single-machine session (``local`` master) with no such setting gets a
    fresh folder of its own, registered as its checkpoint folder; any other
    session without it is refused, since a machine-local folder is not
    visible to executors on other machines.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        d = tempfile.mkdtemp(prefix="reelpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint location for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
