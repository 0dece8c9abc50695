"""Conformed dimensions: dense surrogate keys and key/name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.session import materialize

DIMENSION_MAX_ROWS = 5_000_000
"""Largest dimension that lookups broadcast; larger ones are joined by shuffle."""


def dense_ids(df: DataFrame, order_col: str, id_col: str, start: int = 0) -> DataFrame:
    """Number distinct values of ``order_col`` as ``start+1 .. start+N`` in ascending order.

    The values are range-partitioned and checkpointed once, so every partition
    holds a contiguous, stable slice of the order.  Each partition numbers its
    own rows; a per-partition row count (one row per partition) gives the
    offsets.  No step gathers the whole set into one task.
    """
    ranged = materialize(df.select(order_col).repartitionByRange(F.col(order_col).asc()))
    slices = ranged.withColumn("_slice", F.spark_partition_id())
    sizes = slices.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_slice", "_offset")
    numbered = slices.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_slice").orderBy(F.col(order_col).asc()))
    )
    return numbered.join(F.broadcast(offsets), "_slice").select(
        (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("int").alias(id_col),
        F.col(order_col),
    )


def lookup_key(df: DataFrame, dimension: DataFrame, name_col: str, key_col: str = "country_id") -> DataFrame:
    """Swap a name column for the dimension key; rows with an unknown name vanish."""
    dim = dimension.select(F.col("country_name").alias(name_col), F.col("country_id").alias(key_col))
    return df.join(dim, name_col, "inner").drop(name_col)


def attach_name(
    df: DataFrame, dimension: DataFrame, key_col: str, name_col: str, keep_key: bool = False
) -> DataFrame:
    """Add the dimension name for a key column (the dimension playing a role)."""
    dim = dimension.select(F.col("country_id").alias(key_col), F.col("country_name").alias(name_col))
    out = df.join(dim, key_col, "inner")
    return out if keep_key else out.drop(key_col)
