"""Table descriptors, schema conformance, and reads/writes through them.

A ``TableSpec`` names a table's declared columns (in order) and, optionally, its
partition columns.  Reading or writing through a spec always *conforms*: each
declared column is converted by name, extra columns are dropped and a missing
column is an error.  Conversions are lenient (bad values become NULL) and never
depend on the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.dates import iso_date
from portolan.functions.numbers import decimal_text, whole_part


class SchemaError(ValueError):
    """A declared column is missing or a descriptor is inconsistent."""


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of a stored or raw table."""

    name: str
    schema: T.StructType
    partition_cols: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        unknown = [c for c in self.partition_cols if c not in self.schema.fieldNames()]
        if unknown:
            raise SchemaError(f"{self.name}: unknown partition columns {unknown}")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


TYPE_NAMES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def spec(name: str, columns: Sequence[tuple[str, str]], partition_cols: Sequence[str] = ()) -> TableSpec:
    """Build a ``TableSpec`` from ``(column, type-name)`` pairs."""
    schema = T.StructType([T.StructField(c, TYPE_NAMES[t], True) for c, t in columns])
    return TableSpec(name, schema, tuple(partition_cols))


def convert(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Lenient conversion of one column to a declared type.

    Text to integer truncates a decimal fraction ('33.8' -> 33); text to a
    floating type accepts only decimal numbers; text to date accepts only
    ``yyyy-mm-dd``.  Everything else goes through ``try_cast``.
    """
    if source == target:
        return col
    if isinstance(source, T.StringType):
        if isinstance(target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            return whole_part(col).try_cast(target)
        if isinstance(target, (T.FloatType, T.DoubleType)):
            return decimal_text(col).try_cast(target)
        if isinstance(target, T.DateType):
            return iso_date(col)
    return col.try_cast(target)


def conform(df: DataFrame, table: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the declared columns, converting each by name
    (columns in ``keep`` follow unchanged)."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in table.columns if c not in present]
    if missing:
        raise SchemaError(f"{table.name}: missing declared columns {missing}")
    return df.select(
        *[
            convert(F.col(f"`{f.name}`"), present[f.name], f.dataType).alias(f.name)
            for f in table.schema.fields
        ],
        *keep,
    )


def read_table(
    spark: SparkSession,
    path: str,
    table: TableSpec,
    data_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table and conform it to its spec.

    CSV is read as text with a header (no inference, no positional schema), so
    files with undeclared or reordered columns still bind by name.  Parquet is
    read with the declared schema (an empty table has no files to infer it
    from) and recovers partition columns from folder names.
    """
    if data_format == "csv":
        df = spark.read.options(header="true", inferSchema="false", **options).csv(path)
    elif data_format == "parquet":
        df = spark.read.schema(table.schema).parquet(path)
    else:
        raise SchemaError(f"{table.name}: unsupported format {data_format!r}")
    return conform(df, table)


def write_table(df: DataFrame, path: str, table: TableSpec) -> None:
    """Conform and write as Parquet, replacing the whole table.

    Partitioned tables get one folder per value (nested when there are several
    partition columns).  Rows are rebalanced on the partition columns so each
    value lands in few files, while adaptive execution can still split a value
    that holds a large share of the rows.
    """
    out = conform(df, table)
    writer_df = out.hint("rebalance", *table.partition_cols) if table.partition_cols else out
    writer = writer_df.write.mode("overwrite")
    if table.partition_cols:
        writer = writer.partitionBy(*table.partition_cols)
    writer.parquet(path)


def validate_partitioning(table: TableSpec, partition_cols: Sequence[str]) -> TableSpec:
    """A copy of ``table`` partitioned by ``partition_cols``; unknown columns raise
    before anything is written."""
    return TableSpec(table.name, table.schema, tuple(partition_cols))
