"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelpulse.session import checkpoint_root


def with_scalars(df: DataFrame, *singles: DataFrame) -> DataFrame:
    """Attach every column of each one-row aggregate in ``singles`` to ``df`` as a scalar subquery.

    This is how a per-group figure meets a global total (a share of all
    users, a page count): the total is computed once and read as a scalar,
    with no join at all.
    """
    for single in singles:
        for name in single.columns:
            df = df.withColumn(name, single.select(name).scalar())
    return df


def number_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list, name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Number every row 1, 2, ... within its group in ``order_cols`` order, without a per-group task.

    A plain ``row_number()`` window puts a whole group in one task, which a
    single very large group (say a third of all rows) turns into one huge
    sort. Instead the rows are range-partitioned on ``group_cols +
    order_cols``, so a large group spans many partitions; each partition
    numbers its slice locally, and each slice is shifted by the row count of
    the same group in earlier partitions. Those per-(partition, group) counts
    are tiny, so only they are ranked by a group window. The partitioned rows are
    checkpointed: range boundaries are sampled anew whenever they are computed,
    so both uses must read one result.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    keys = [F.col(c) for c in group_cols]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *keys, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    sizes = local.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before_w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before_w), F.lit(0))).drop("_n")
    return (
        local.join(offsets, ["_part", *group_cols])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def page_counts(df: DataFrame, limit: int) -> DataFrame:
    """One row: the number of rows of ``df`` (``total_count``) and ``ceil(total / limit)`` (``total_pages``)."""
    from pyspark.sql import functions as F

    return df.agg(F.count(F.lit(1)).alias("total_count")).withColumn(
        "total_pages", F.ceil(F.col("total_count") / F.lit(limit)).cast("bigint")
    )
