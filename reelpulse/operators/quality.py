"""Data quality: the store's declared rules checked over whole tables.

``validate_constraints`` reports every row that breaks a NOT NULL, CHECK,
primary-key or UNIQUE rule; ``orphan_rows`` reports every child row whose
foreign key has no parent. Both are a union of independent set operations:
key collisions are a ``groupBy(key).count() > 1`` joined back (a partial
aggregate, so a hot key is counted without landing whole in one task) and
orphans are ``left_anti`` joins against the parent's distinct ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.schemas import CHECKS, FOREIGN_KEYS, NOT_NULL, UNIQUE_KEYS

VIOLATION_COLUMNS = ["table_name", "row_id", "rule", "column_name"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _colliding(df: DataFrame, table: str, key: list[str], rule: str) -> DataFrame:
    k = df.select("id", *key).filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    dup = k.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    return k.join(dup, key, "left_semi").select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule"),
        F.lit(",".join(key)).alias("column_name"),
    )


def table_violations(name: str, df: DataFrame) -> DataFrame | None:
    """Violations of one table's rules, or None if the table has no rules.

    Every NOT NULL and CHECK rule is evaluated in a single pass: each row
    yields the array of rules it breaks, which is exploded (rows that break
    nothing yield nothing). Key collisions need a grouping each.
    """
    row_rules = [(F.col(c).isNull(), "not_null", c) for c in NOT_NULL.get(name, [])]
    row_rules += [
        (F.col(c).isNotNull() & ~F.col(c).isin(allowed), "check", c) for t, c, allowed in CHECKS if t == name
    ]
    parts = []
    if row_rules:
        broken = F.array_compact(
            F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"))) for cond, rule, col in row_rules])
        )
        parts.append(
            df.select(F.col("id").alias("row_id"), F.explode(broken).alias("v")).select(
                F.lit(name).alias("table_name"), "row_id", "v.rule", "v.column_name"
            )
        )
    parts.append(_colliding(df, name, ["id"], "primary_key").withColumn("column_name", F.lit("id")))
    for table, key in UNIQUE_KEYS:
        if table == name:
            parts.append(_colliding(df, name, key, "unique"))
    return _union(parts) if parts else None


def validate_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table, row, rule, column) violation across ``tables`` (name → DataFrame)."""
    parts = [v for name, df in tables.items() if (v := table_violations(name, df)) is not None]
    return _union(parts).select(*VIOLATION_COLUMNS)


def orphan_rows(tables: dict[str, DataFrame], edges: list[tuple[str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent id, for every edge among ``tables``."""
    parts = []
    for child, col, parent in edges:
        if child not in tables or parent not in tables:
            continue
        ids = tables[parent].select(F.col("id").alias(col)).distinct()
        parts.append(
            tables[child].filter(F.col(col).isNotNull()).select("id", col)
            .join(ids, col, "left_anti")
            .select(
                F.lit(child).alias("table_name"), F.col("id").alias("row_id"), F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("missing_value"),
            )
        )
    return _union(parts)


def row_counts(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """One report row: rows before, removed and after (stored rows)."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.withColumn("rows_after", a.scalar()).select(
        F.lit(table).alias("table_name"), "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after",
    )


def removal_report(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Rows before, removed and after for each ``(table, before, after)``."""
    return _union([row_counts(b, a, t) for t, b, a in pairs])
