"""Build small raw input folders for tests.  Every name, code and figure in
them is made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from portolan.sources.catalog import RAW_TABLES


def write_raw(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each raw table (missing tables empty, missing columns NULL) as Parquet."""
    for name, spec in RAW_TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(c) for c in spec.columns) for r in rows]
        spark.createDataFrame(data, spec.schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def arrival(cicid, **kw):
    row = dict(cicid=cicid, i94yr=2016.0, i94mon=4.0, i94cit=101.0, i94res=101.0, i94port="AAA",
               arrdate=20545.0, depdate=20550.0, i94mode=1.0, i94addr="NY", i94visa=2.0, gender="F",
               biryear=1980.0, dtadfile="20160402")
    row.update(kw)
    return row


CODES = [
    dict(code_set="i94res", code="101", label="OSTRAVIA"),
    dict(code_set="i94cit", code="101", label="OSTRAVIA"),
    dict(code_set="i94res", code="102", label="Garrinor"),
    dict(code_set="i94cit", code="102", label="Garrinor"),
    dict(code_set="i94res", code="103", label="NORTH VELDA, PR"),
    dict(code_set="i94port", code="AAA", label="ALPHA PORT, NY"),
    dict(code_set="i94mode", code="1", label="AIR"),
    dict(code_set="i94addr", code="NY", label="NEW YORK"),
    dict(code_set="i94visa", code="1", label="BUSINESS"),
    dict(code_set="i94visa", code="2", label="PLEASURE"),
    dict(code_set="i94visa", code="3", label="STUDENT"),
]
ALIASES = [dict(variant="NORTH VELDA, PR", canonical="VELDA"), dict(variant="X (MAINLAND)", canonical="X")]
