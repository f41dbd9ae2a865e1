"""The country list the service bundles: a JSON array of ``iso_3166_1, english_name, native_name`` records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTRY_SCHEMA = "iso_3166_1 string, english_name string, native_name string"


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Load the country list (a JSON array document) with a declared schema; one row per country.

    Records without a code are dropped; repeated codes are kept and reported by
    :func:`duplicate_country_codes`.
    """
    df = spark.read.schema(COUNTRY_SCHEMA).option("multiLine", True).json(path)
    return df.filter(F.col("iso_3166_1").isNotNull())


def duplicate_country_codes(countries: DataFrame) -> DataFrame:
    """Codes that appear more than once in the list."""
    return countries.groupBy("iso_3166_1").count().filter(F.col("count") > 1)
