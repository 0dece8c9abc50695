"""Approximate aggregates backed by Spark's built-in, mergeable sketches.

* distinct counts: HyperLogLog (``approx_count_distinct``; ``hll_sketch_agg`` /
  ``hll_union_agg`` when per-slice sketches are kept and merged later);
* quantiles: ``percentile_approx`` (a mergeable quantile summary whose rank
  error is at most 1/accuracy of the group size).

All run as partial + final aggregates, so per-task state stays bounded
whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
"""log2 of the HLL sketch's bucket count: about 0.8% relative standard error."""

QUANTILE_ACCURACY = 10_000
"""``percentile_approx`` accuracy: rank error at most 0.01% of the group."""


def distinct_sketches(df: DataFrame, keys: Sequence[str], slice_col: Column, value: str,
                      lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of ``value`` per key and data slice (``sketch`` column, binary).

    Slices sketches can be stored and merged later with ``merge_distinct_sketches``.
    """
    return df.groupBy(*keys, slice_col.alias("_slice")).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))


def merge_distinct_sketches(sketches: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Union per-slice HLL sketches per key and estimate the distinct count."""
    return sketches.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(out))


def approx_quantiles(value: Column, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of values at the given ranks (aggregate)."""
    return F.percentile_approx(value, list(probabilities), accuracy)
