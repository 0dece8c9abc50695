"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_long(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Mapping[str, object],
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """One row per key and non-NULL value column.

    ``value_cols`` maps each wide column to the value that names it in the long
    output (for example ``{"y2016": 2016}``).  NULL cells produce no row.
    Planned as a single ``Expand``: no shuffle, no per-row maps.
    """
    labels = {c: v for c, v in value_cols.items()}
    long = df.unpivot(list(key_cols), list(labels), "_column", value_name)
    label = F.lit(None)
    for column, value in labels.items():
        label = F.when(F.col("_column") == column, F.lit(value)).otherwise(label)
    return (
        long.where(F.col(value_name).isNotNull())
        .withColumn(var_name, label)
        .select(*key_cols, var_name, value_name)
    )
