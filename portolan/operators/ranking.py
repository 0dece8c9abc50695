"""Ranking, ordering and top-k operators with explicit tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str,
) -> DataFrame:
    """Number rows 1..n within each group by ``order``; ties get different numbers.

    ``order`` should end with a key column so that numbering is repeatable.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_per_group(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group, numbered.  The filter on the row number
    lets Spark keep at most ``k`` rows per group in each task before shuffling."""
    ranked = rank_within(df, partition_cols, order, rank_col)
    return ranked.where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)
