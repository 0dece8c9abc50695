"""Aggregate measures: shares of a total, means with support, weighted means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(
    df: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
    total_col: str,
    share_col: str,
) -> DataFrame:
    """Add the group total of ``value_col`` and each row's fraction of it.

    With no partition columns the total is over the whole frame; it is then a
    scalar subquery (a partial and final aggregate), so no task holds every row.
    """
    if partition_cols:
        w = Window.partitionBy(*partition_cols)
        out = df.withColumn(total_col, F.sum(value_col).over(w))
    else:
        out = df.withColumn(total_col, df.agg(F.sum(value_col)).scalar())
    return out.withColumn(
        share_col, F.try_divide(F.col(value_col).cast("double"), F.col(total_col).cast("double"))
    )


def mean_with_support(
    df: DataFrame, keys: Sequence[str], value: Column, mean_col: str, count_col: str, min_count: int
) -> DataFrame:
    """Mean and non-NULL count per group, keeping groups whose count exceeds ``min_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.avg(value).alias(mean_col), F.count(value).alias(count_col))
        .where(F.col(count_col) > min_count)
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate Σ(value·weight) / Σweight, widened to double first so it cannot
    overflow; NULL when the weights sum to 0 or no row has both."""
    both = value.isNotNull() & weight.isNotNull()
    v = F.when(both, value.cast("double"))
    w = F.when(both, weight.cast("double"))
    return F.try_divide(F.sum(v * w), F.sum(w))
