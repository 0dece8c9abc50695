"""Data-quality and name-reconciliation jobs over the raw inputs.

They report what the loads would reject, where codes and names fail to line up
and which raw rows repeat, so nothing is dropped silently.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions import code_text, is_filled
from portolan.operators.cleaning import ascending_nulls_last, first_per_key, lookup_key, prepare_codebook
from portolan.plans.warehouse import (
    FACT_ORDER_COLUMNS,
    FACT_YEAR,
    Warehouse,
    arrival_fact_columns,
    build_warehouse,
    clean_residence,
    stage_arrivals,
    warehouse_root,
)
from portolan.sources.catalog import (
    ARRIVALS_FACT,
    ARRIVAL_RECORDS,
    CAPITAL_YEARS,
    CITY_FACT,
    CODED_COLUMNS,
    COUNTRY_DIMENSION,
    COUNTRY_TEMPERATURE_FACT,
    GDP_FACT,
    GDP_YEARS,
    GLOBAL_TEMPERATURE_FACT,
    HUMAN_CAPITAL_FACT,
    LAND_MEASURES,
    NUMERIC_CODED_COLUMNS,
    PRESS_FREEDOM_FACT,
    PRESS_YEARS,
    ROW_ID,
    STAGED_ARRIVALS,
    RawInputs,
    year_column,
)
from portolan.sources.tables import SchemaError, TYPE_NAMES, convert
from portolan.sources.versions import StoredTables

# ------------------------------------------------------------ raw validation

INTEGER_ARRIVAL_COLUMNS = ("cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "depdate", "i94mode",
                           "i94visa", "biryear")

DECLARED_RAW_TYPES: dict[str, list[tuple[str, str]]] = {
    "arrival_records": [
        (c, ("bigint" if c == "cicid" else "int") if c in INTEGER_ARRIVAL_COLUMNS else "string")
        for c in ARRIVAL_RECORDS.columns[:14]
    ],
    "gdp_panel": [("country_name", "string")] + [(year_column(y), "float") for y in GDP_YEARS],
    "capital_panel": [("country_name", "string")] + [(year_column(y), "float") for y in CAPITAL_YEARS],
    "press_panel": [("country_name", "string"), ("indicator", "string")]
    + [(year_column(y), "float") for y in PRESS_YEARS],
    "land_temperatures": [("dt", "date")] + [(m, "float") for m in LAND_MEASURES],
    "country_temperatures": [
        ("dt", "date"), ("AverageTemperature", "float"), ("AverageTemperatureUncertainty", "float"),
        ("Country", "string"),
    ],
    "city_demographics": [
        ("city", "string"), ("state", "string"), ("median_age", "int"), ("male_population", "int"),
        ("female_population", "int"), ("total_population", "int"), ("number_of_veterans", "int"),
        ("foreign_born", "int"), ("average_household_size", "float"), ("race", "string"), ("race_count", "int"),
    ],
}
"""Declared type of every validated raw column, by table."""


def _filled(col: Column, source: T.DataType) -> Column:
    return is_filled(col) if isinstance(source, T.StringType) else col.isNotNull()


def validate_table(df: DataFrame, table_name: str, declared: list[tuple[str, str]]) -> DataFrame:
    """Filled and rejected cell counts of each declared column, in one pass.

    Raises ``SchemaError`` when a declared column is missing; never alters data.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c, _ in declared if c not in present]
    if missing:
        raise SchemaError(f"{table_name}: missing declared columns {missing}")
    aggs = []
    for column, type_name in declared:
        source = present[column]
        col = F.col(f"`{column}`")
        filled = _filled(col, source)
        converted = convert(col, source, TYPE_NAMES[type_name])
        aggs.append(F.count(F.when(filled, 1)).alias(f"f_{column}"))
        aggs.append(F.count(F.when(filled & converted.isNull(), 1)).alias(f"r_{column}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(type_name).alias("declared_type"),
                F.col(f"f_{column}").alias("filled"),
                F.col(f"r_{column}").alias("rejected"),
            )
            for column, type_name in declared
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.declared_type", "r.filled", "r.rejected"
    )


def validate_raw_inputs(raw: RawInputs) -> DataFrame:
    """Per raw table and declared column: filled cells and cells that fail conversion."""
    out = None
    for table_name, declared in DECLARED_RAW_TYPES.items():
        part = validate_table(raw.read(table_name), table_name, declared)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------ arrival audits


def _profile_value(col: Column, source: T.DataType) -> Column:
    """Text form of a cell for distinct counting; NULL when the cell counts as missing."""
    if isinstance(source, T.StringType):
        return F.when(is_filled(col), col)
    if isinstance(source, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value, as in grouping.
        return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
    return col.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Rows, missing cells and distinct values of every column.

    Cells are stacked as (column, value) and counted per value first, so a
    value repeated across many rows collapses in each task before the shuffle.
    Rows are dealt to tasks of moderate size before that: a task holds every
    distinct value it meets, and a whole input file can have very many.
    """
    stacked = df.repartition(F.xxhash64(*df.columns)).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), _profile_value(F.col(f"`{f.name}`"), f.dataType).alias("value"))
                    for f in df.schema.fields
                ]
            )
        ).alias("c")
    ).select("c.column_name", "c.value")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct"),
    ).select("column_name", F.col("rows").cast("bigint"), "nulls", "distinct")


def profile_arrival_nulls(records: DataFrame) -> DataFrame:
    """Profile all 19 raw arrival columns (by name)."""
    return profile_columns(records.select(*ARRIVAL_RECORDS.columns))


def duplicate_arrival_ids(records: DataFrame) -> DataFrame:
    """Raw ids that occur more than once, with how their copies differ.

    Rows are dealt by id once, and those whose id is unique are left out.  Exact copies
    then collapse, and months, years and ids are counted without moving a row again.
    """
    all_cols = ARRIVAL_RECORDS.columns
    with_id = records.select(*all_cols).where(F.col("cicid").isNotNull()).repartition("cicid")
    copies = F.count(F.lit(1)).over(Window.partitionBy("cicid"))
    distinct_rows = with_id.withColumn("_copies", copies).where("_copies > 1").groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_n"))
    totals = F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows")
    per_month = distinct_rows.groupBy("cicid", "i94yr", "i94mon").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    per_year = per_month.groupBy("cicid", "i94yr").agg(*totals, F.count("i94mon").alias("_months"))
    per_id = per_year.groupBy("cicid").agg(
        F.sum("_n").alias("row_count"),
        F.sum("_rows").alias("distinct_rows"),
        F.count("i94yr").alias("years"),
        F.coalesce(F.sum(F.when(F.col("i94yr").isNotNull(), F.col("_months"))), F.lit(0)).alias("months"),
    )
    return per_id.select("cicid", F.col("row_count").cast("bigint"), "distinct_rows", "years", "months")


def codebook_coverage(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Raw codes the code book cannot decode, per coded column (NULL cells as a NULL code)."""
    stacked = records.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("code_set"), code_text(F.col(c), c in NUMERIC_CODED_COLUMNS).alias("code"))
                    for c in CODED_COLUMNS
                ]
            )
        ).alias("c")
    ).select("c.code_set", "c.code")
    counts = stacked.groupBy("code_set", "code").agg(F.count(F.lit(1)).alias("rows"))
    book = prepare_codebook(codes)
    return counts.join(book, lookup_key(F.col("code_set"), F.col("code")) == F.col("_book_key"), "left_anti")


def staged_with_row_ids(raw: RawInputs, codebook: DataFrame) -> DataFrame:
    """Staged arrivals that keep the raw row identity ``_row``."""
    return stage_arrivals(raw.arrival_records_with_row_ids(), codebook, extra=(ROW_ID,))


def quarantine_rejected_arrivals(
    staged: DataFrame, dimension: DataFrame, aliases: DataFrame, year: int = FACT_YEAR
) -> DataFrame:
    """Every staged row the arrivals fact leaves out, with the first reason.

    ``staged`` carries the raw row identity ``_row`` (``staged_with_row_ids``),
    which is the same on every evaluation.  The kept row of each admission id
    is chosen as in the fact (row identity as the last tie-break) and rows are
    matched back on the identity, a key with no skew.  Reasons: ``country``
    (residence not in the dimension), ``year`` (not the fact year),
    ``duplicate``.
    """
    rows = clean_residence(staged, aliases)
    names = dimension.select(F.col("country_name").alias("_residence"), F.col("country_id").alias("_id"))
    rows = rows.join(names, "_residence", "left")
    eligible = rows.where(F.col("_id").isNotNull() & (F.col("i94yr") == year))
    facts = eligible.select(ROW_ID, *arrival_fact_columns("_id"))
    order = ascending_nulls_last(FACT_ORDER_COLUMNS) + [F.col(ROW_ID).asc()]
    kept = first_per_key(facts, ["immigration_id"], order).select(ROW_ID)
    rejected = rows.join(kept, ROW_ID, "left_anti")
    reason = (
        F.when(F.col("_id").isNull(), F.lit("country"))
        .when(~F.col("i94yr").eqNullSafe(F.lit(year)), F.lit("year"))
        .otherwise(F.lit("duplicate"))
    )
    return rejected.select("cicid", "i94yr", reason.alias("reason"))


# ------------------------------------------------------- name reconciliation


SOURCES = ("gdp", "human_capital", "press_freedom", "temperature", "arrivals")


def country_name_sources(name_sources: DataFrame) -> DataFrame:
    """For every dimension name, how many sources use it and which."""
    flags = [F.max(F.col("source") == F.lit(s)).alias(f"in_{s}") for s in SOURCES]
    return name_sources.groupBy("country_name").agg(
        F.count_distinct("source").cast("int").alias("sources"), *flags
    )


def deletion_variants(names: DataFrame, column: str, max_deletions: int) -> DataFrame:
    """Every string obtained by deleting up to ``max_deletions`` characters.

    Two strings within edit distance k always share such a variant (k
    deletions from each side suffice), so joining on variants finds every
    pair within distance k exactly, without comparing all pairs.
    """
    base = names.select(F.col(column).alias("_name")).distinct()
    current = base.select("_name", F.col("_name").alias("_variant"))
    result = current
    for _ in range(max_deletions):
        length = F.char_length("_variant")
        spread = current.where(length > 0).select(
            "_name", "_variant", F.explode(F.sequence(F.lit(1), F.char_length("_variant"))).alias("_pos")
        )
        current = spread.select(
            "_name",
            F.concat(
                F.expr("substring(_variant, 1, _pos - 1)"), F.expr("substring(_variant, _pos + 1)")
            ).alias("_variant"),
        ).distinct()
        result = result.unionByName(current)
    return result.distinct()


def suggest_country_aliases(name_sources_table: DataFrame, max_distance: int = 3) -> DataFrame:
    """For each name used by one source, the closest name used by several.

    Candidate pairs come from an equi-join on shared deletion variants, which
    finds every pair within ``max_distance`` edits; the exact Levenshtein
    distance then picks the closest (ties by candidate).
    """
    singles = name_sources_table.where(F.col("sources") == 1).select(F.col("country_name").alias("variant"))
    shared = name_sources_table.where(F.col("sources") >= 2).select(F.col("country_name").alias("candidate"))
    v = deletion_variants(singles, "variant", max_distance).select(F.col("_name").alias("variant"), "_variant")
    c = deletion_variants(shared, "candidate", max_distance).select(F.col("_name").alias("candidate"), "_variant")
    pairs = v.join(c, "_variant").select("variant", "candidate").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("variant", "candidate")).where(
        F.col("distance") <= max_distance
    )
    best = first_per_key(scored, ["variant"], [F.col("distance").asc(), F.col("candidate").asc()])
    return best.select("variant", "candidate", F.col("distance").cast("int"))


# ----------------------------------------------------------- from raw folders


def validate_raw_inputs_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return validate_raw_inputs(RawInputs(spark, raw_root))


def profile_arrival_nulls_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return profile_arrival_nulls(RawInputs(spark, raw_root).read("arrival_records"))


def duplicate_arrival_ids_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return duplicate_arrival_ids(RawInputs(spark, raw_root).read("arrival_records"))


def codebook_coverage_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = RawInputs(spark, raw_root)
    return codebook_coverage(raw.arrival_records, raw.arrival_codes)


def quarantine_rejected_arrivals_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the quarantine table beside the warehouse facts and return it."""
    wh = Warehouse.from_raw(spark, raw_root)
    path = f"{warehouse_root(spark, raw_root)}/quarantine/arrivals"
    staged = staged_with_row_ids(wh.raw, wh.codebook)
    quarantine_rejected_arrivals(staged, wh.dimension, wh.aliases).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def country_name_sources_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return country_name_sources(Warehouse.from_raw(spark, raw_root).name_sources)


def suggest_country_aliases_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return suggest_country_aliases(country_name_sources(Warehouse.from_raw(spark, raw_root).name_sources))


# ------------------------------------------------------------- stored tables

TABLE_KEYS = {
    # table: (key columns, column that refers to the country dimension)
    STAGED_ARRIVALS: ([], None),
    COUNTRY_DIMENSION: (["country_name"], None),
    ARRIVALS_FACT: (["immigration_id"], "origin_country_id"),
    GDP_FACT: (["country_id", "year"], "country_id"),
    HUMAN_CAPITAL_FACT: (["country_id", "year"], "country_id"),
    PRESS_FREEDOM_FACT: (["country_id", "year"], "country_id"),
    GLOBAL_TEMPERATURE_FACT: (["date"], None),
    COUNTRY_TEMPERATURE_FACT: (["date", "country_id"], "country_id"),
    CITY_FACT: (["city", "state", "race"], None),
}


def audit_warehouse(tables: StoredTables) -> DataFrame:
    """Check the keys and references of stored tables without changing them.

    ``missing_keys`` counts rows with a NULL in the key, ``repeated_rows`` those beyond the
    first of each key, and ``unknown_countries`` those whose country the dimension lacks.
    NULL where a table has no key or no reference.  Rows are counted by key first, so one
    key with many rows is no burden.
    """
    dimension = tables.read(COUNTRY_DIMENSION).select(F.col("country_id").alias("known")).distinct()
    none, checks = F.lit(None).cast("bigint"), []
    for table, (keys, country) in TABLE_KEYS.items():
        df = tables.read(table)
        missing = functools.reduce(operator.or_, (F.col(key).isNull() for key in keys), F.lit(False))
        zero = lambda total: F.coalesce(total, F.lit(0))
        totals = df.groupBy(*keys).count().agg(
            zero(F.sum("count")).alias("row_count"),
            (zero(F.sum(F.when(missing, F.col("count")))) if keys else none).alias("missing_keys"),
            (zero(F.sum(F.when(~missing, F.col("count") - 1))) if keys else none).alias("repeated_rows"),
        )
        unknown = df.limit(0).agg(none.alias("unknown_countries"))
        if country:
            by_country = df.groupBy(F.col(country).alias("known")).count().join(dimension, "known", "left_anti")
            unknown = by_country.agg(zero(F.sum("count")).alias("unknown_countries"))
        checks.append(totals.withColumn("unknown_countries", unknown.scalar()).withColumn("table_name", F.lit(table.name)))
    columns = ["table_name", "row_count", "missing_keys", "repeated_rows", "unknown_countries"]
    return functools.reduce(DataFrame.unionByName, checks).select(*columns)


def audit_warehouse_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build the warehouse of a raw folder and audit it as stored."""
    root = warehouse_root(spark, raw_root)
    build_warehouse(RawInputs(spark, raw_root), root)
    return audit_warehouse(StoredTables(spark, root))
