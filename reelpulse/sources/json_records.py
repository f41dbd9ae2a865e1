"""JSON payload files: one JSON document per line, parsed with a declared schema.

Lines that are not a JSON object matching the schema are split off as
rejects with their raw text instead of failing the read or being silently
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions.core import json_value


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str) -> dict[str, DataFrame]:
    """``{"records": parsed rows, "rejects": (raw) lines that did not parse}``.

    Parsing keeps a corrupt-record field, so a malformed line is told apart
    from a well-formed one whose fields are all null.
    """
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    with_corrupt = T.StructType(list(struct.fields) + [T.StructField("_corrupt", T.StringType())])
    lines = spark.read.text(path).withColumnRenamed("value", "raw")
    parsed = lines.withColumn(
        "_rec",
        F.when(
            json_value("raw", "{", "map<string,string>").isNotNull(),
            F.from_json("raw", with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}),
        ),
    )
    ok = F.col("_rec").isNotNull() & F.col("_rec._corrupt").isNull()
    return {
        "records": parsed.filter(ok).select(*[F.col(f"_rec.{f.name}").alias(f.name) for f in struct.fields]),
        "rejects": parsed.filter(~ok & (F.trim("raw") != "")).select("raw"),
    }
