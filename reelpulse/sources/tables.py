"""Typed scans of the store's tables.

Each table lives in its own Parquet folder or file under a root location.
Reading with the declared schema keeps plans stable and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelpulse.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema, optionally projecting ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None while nothing has been written there; any other fault is raised."""
    try:
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


RUNS_SCHEMA = "run bigint, folder string"

# Ids of a large catalog repeat in many rows. Past Parquet's usual 1 MB of distinct values each would be written out in full every time.
REPEATED_IDS = {"parquet.dictionary.page.size": str(64 << 20)}


def publish_run(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the current content of the table at ``path``; :func:`read_published` then returns them.

    Each run writes a folder of its own and is listed only once it is
    complete. A reader never sees half a table, a run that failed changes
    nothing, and earlier runs stay until the table's owner removes them.
    """
    spark = rows.sparkSession
    runs = read_or_none(spark, f"{path}/runs", RUNS_SCHEMA)
    last = runs.agg(F.max("run")).first()[0] if runs is not None else 0
    folder = f"run-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").options(**REPEATED_IDS).parquet(f"{path}/{folder}")
    spark.createDataFrame([(last + 1, folder)], RUNS_SCHEMA).write.mode("append").parquet(f"{path}/runs")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table that the last complete :func:`publish_run` wrote to ``path``."""
    folder = spark.read.schema(RUNS_SCHEMA).parquet(f"{path}/runs").orderBy(F.col("run").desc(), "folder").first()["folder"]
    return spark.read.parquet(f"{path}/{folder}")


class Catalog:
    """Named tables under one root, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
