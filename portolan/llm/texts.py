"""Columns computed from one whole text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE = 64
"""Rows whose results are sent back together by ``add_per_text``."""


def per_text(function: Callable[[str], tuple], schema: str) -> Callable[..., Column]:
    """A column function that gives a struct of ``schema`` for each text; null counts as empty.

    Only the text travels to Python, in Arrow batches.  The function is marked as not
    deterministic so that filters on its result don't make Spark compute it twice.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(text or "") for text in texts], columns=names)

    return F.pandas_udf(apply, schema).asNondeterministic()


def add_per_text(
    table: DataFrame, function: Callable[[str], tuple], schema: str, text: str = "text", into: str = "found"
) -> DataFrame:
    """Add a struct ``into`` of ``schema``, computed from each text; null counts as empty.

    This is for long results, such as the tokens of a text: they go back to Spark
    ``SLICE`` rows at a time, so that those of a whole batch never pile up.  A column
    that already has the name ``into`` is replaced.
    """
    fields = T.StructType.fromDDL(schema)
    kept = [i for i, name in enumerate(table.columns) if name != into]
    source = table.columns.index(text)
    types = [to_arrow_type(field.dataType) for field in fields]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                columns = zip(*(function(value or "") for value in part.column(source).to_pylist()))
                found = pa.StructArray.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, types)], fields.names
                )
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in kept), found], [*(part.schema.names[i] for i in kept), into]
                )

    return table.mapInArrow(apply, T.StructType([*(table.schema[i] for i in kept), T.StructField(into, fields)]))
