"""Global 1-based ordinals without moving all rows into one task.

Rows are range-partitioned on the ordering, numbered within each partition,
and shifted by the row counts of the partitions before them. Only the per-
partition counts (one row per partition) are combined globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplake.operators.joins import join_small, materialize


def global_ordinal(df: DataFrame, order_cols: str | list[str], name: str = "ordinal",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ascending ``order_cols`` (NULL first).

    Rows with equal keys land in the same range partition; ties among them are
    broken arbitrarily.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in cols])
    ranged = materialize(ranged.withColumn("_part", F.spark_partition_id()), "ordinal")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*[F.col(c).asc_nulls_first() for c in cols]))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        join_small(local, offsets, "_part", "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
