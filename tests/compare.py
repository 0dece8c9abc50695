"""Helpers to compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from portolan.plans import arrivals, audits, cities, climate, indicators, marts, sketches, warehouse

RAW_TABLES = (
    "arrival_records", "arrival_codes", "country_aliases", "gdp_panel", "capital_panel", "press_panel",
    "land_temperatures", "country_temperatures", "city_demographics",
)
QUERY_MODULES = (arrivals, cities, climate, indicators, audits, warehouse, sketches, marts)


def data_dir(scale: str) -> str:
    """Folder of one scale factor (``sf0.01``) or of the odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def query_function(name: str):
    """The library function running query ``name`` from a raw folder."""
    for module in QUERY_MODULES:
        fn = getattr(module, f"{name}_from_raw", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duckdb_rows(sql: str, raw_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{raw_dir}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("d", v.date())
    if v is None:
        return ("", None)
    return (type(v).__name__ if not isinstance(v, (int, bool)) else "n", v)


def canonical(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def differences(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list[str]:
    a, b = canonical(spark_rows), canonical(sql_rows)
    if a == b:
        return []
    out = [f"rows: spark {len(a)}, duckdb {len(b)}"]
    sa, sb = set(a), set(b)
    out += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
    out += [f"only duckdb: {r}" for r in list(sb - sa)[:limit]]
    return out
