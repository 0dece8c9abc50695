"""Table-building jobs of the arrivals data lake.

Each job is a pure function from DataFrames to a DataFrame; ``Warehouse`` wires
them to the raw inputs lazily, and ``build_warehouse`` runs the full refresh
that writes all nine stored tables.  Order matters: the dimension is built from
every source before any fact that is keyed by it.
"""

from __future__ import annotations

import functools
import hashlib
import operator
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions import (
    clean_name,
    code_text,
    decade_label,
    iso_date,
    normalize_text,
    sas_date,
    strip_quotes,
    text_to_float,
    text_to_int,
    to_int,
)
from portolan.operators.cleaning import (
    apply_aliases,
    ascending_nulls_last,
    decode_codes,
    first_per_key,
    prepare_aliases,
    prepare_codebook,
)
from portolan.operators.dimensions import DIMENSION_MAX_ROWS, attach_name, dense_ids, lookup_key
from portolan.operators.ranking import rank_within
from portolan.operators.reshape import unpivot_long
from portolan.session import broadcast_if_small, materialize, shared_dir, store
from portolan.sources.catalog import (
    ARRIVALS_FACT,
    CAPITAL_YEARS,
    CITY_FACT,
    CODED_COLUMNS,
    COUNTRY_DIMENSION,
    COUNTRY_TEMPERATURE_FACT,
    GDP_FACT,
    GDP_YEARS,
    GLOBAL_TEMPERATURE_FACT,
    HUMAN_CAPITAL_FACT,
    NUMERIC_CODED_COLUMNS,
    PRESS_FREEDOM_FACT,
    PRESS_YEARS,
    STAGED_ARRIVALS,
    RawInputs,
    write_stored,
    year_column,
)
from portolan.sources.tables import TableSpec
from portolan.sources.versions import StoredTables

FACT_YEAR = 2016
"""Arrival year the arrivals fact keeps."""

PRESS_FREEDOM_INDICATOR = "Press Freedom Index"
"""Indicator value of the press panel rows that hold the index (exact match)."""

FACT_ORDER_COLUMNS = ARRIVALS_FACT.columns[1:]
"""Columns after the id, in output order: they pick the kept row of a repeated id."""


# ------------------------------------------------------------------ staging


def code_keys() -> dict[str, object]:
    """Lookup key expression of each coded arrival column."""
    return {c: code_text(F.col(c), numeric=c in NUMERIC_CODED_COLUMNS) for c in CODED_COLUMNS}


def stage_arrivals(records: DataFrame, codebook: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Decode the six coded columns into labels, keeping every raw row.

    Only the 14 declared columns remain (plus any ``extra`` raw columns passed
    through).  Years, months, day numbers and birth years are the exported
    doubles truncated to integers.  A NULL or unmatched code decodes to
    ``UNKNOWN``; labels are copied exactly as stored.  ``codebook`` comes from
    ``prepare_codebook``.
    """
    base = records.select(*STAGED_ARRIVALS.columns, *extra)
    decoded = decode_codes(base, codebook, code_keys())
    return decoded.select(
        F.col("cicid").cast("bigint").alias("cicid"),
        to_int("i94yr").alias("i94yr"),
        to_int("i94mon").alias("i94mon"),
        "i94cit",
        "i94res",
        "i94port",
        to_int("arrdate").alias("arrdate"),
        to_int("depdate").alias("depdate"),
        "i94mode",
        "i94addr",
        "i94visa",
        "occup",
        to_int("biryear").alias("biryear"),
        "gender",
        *extra,
    )


def residence_labels(records: DataFrame, codebook: DataFrame) -> DataFrame:
    """Distinct decoded residence labels of the arrivals (``label``).

    The same set as the ``i94res`` labels of the staged rows, but the distinct
    codes are taken first, so only a handful of rows reach the decode.
    """
    distinct_codes = records.select(code_text(F.col("i94res"), numeric=True).alias("code")).distinct()
    labelled = decode_codes(
        distinct_codes.withColumn("i94res", F.col("code")), codebook, {"i94res": F.col("code")}
    )
    return labelled.select(F.col("i94res").alias("label")).distinct()


# ---------------------------------------------------------------- dimension


def candidate_names(parts: Sequence[tuple[str, DataFrame]], aliases: DataFrame) -> DataFrame:
    """Cleaned, aliased names of each ``(source, frame)``; each frame holds the
    raw names in its only column.  Distinct per source, NULL names dropped."""
    union = None
    for source, df in parts:
        cleaned = df.select(clean_name(F.col(df.columns[0])).alias("country_name")).distinct()
        cleaned = cleaned.withColumn("source", F.lit(source))
        union = cleaned if union is None else union.unionByName(cleaned)
    named = apply_aliases(union, "country_name", aliases)
    return named.where(F.col("country_name").isNotNull()).distinct()


def panel_name_parts(gdp_panel: DataFrame, capital_panel: DataFrame, press_panel: DataFrame) -> list:
    return [
        ("gdp", gdp_panel.select("country_name")),
        ("human_capital", capital_panel.select("country_name")),
        ("press_freedom", press_panel.select("country_name")),
    ]


def country_name_sources(
    gdp_panel: DataFrame,
    capital_panel: DataFrame,
    press_panel: DataFrame,
    country_temperatures: DataFrame,
    residences: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Cleaned, aliased candidate names of the dimension with their source.

    Columns ``country_name`` and ``source`` (gdp, human_capital,
    press_freedom, temperature, arrivals): every panel row (any indicator),
    every country temperature row and every decoded residence label.
    """
    parts = panel_name_parts(gdp_panel, capital_panel, press_panel) + [
        ("temperature", country_temperatures.select("Country")),
        ("arrivals", residences.select("label")),
    ]
    return candidate_names(parts, aliases)


def build_country_dimension(names: DataFrame) -> DataFrame:
    """Distinct names numbered ``1..N`` in code-point order (``country_id``, ``country_name``)."""
    distinct = names.select("country_name").distinct()
    return dense_ids(distinct, "country_name", "country_id")


# ------------------------------------------------------------------- arrivals


def clean_residence(staged: DataFrame, aliases: DataFrame, column: str = "_residence") -> DataFrame:
    """Add the cleaned, aliased residence country name of each staged row."""
    return apply_aliases(staged.withColumn(column, clean_name("i94res")), column, aliases)


def arrival_fact_columns(country_id_col: str = "origin_country_id") -> list:
    """Fact columns from a staged row that already carries its country id."""
    return [
        F.col("cicid").alias("immigration_id"),
        F.col("biryear").alias("birth_year"),
        normalize_text("gender").alias("gender"),
        F.col(country_id_col).alias("origin_country_id"),
        sas_date("arrdate").alias("arrival_date"),
        F.col("i94mode").alias("transportation_type"),
        F.col("i94visa").alias("visa_type"),
        F.col("i94cit").alias("origin_city"),
        normalize_text("i94port").alias("destination_city"),
        normalize_text("i94addr").alias("residence_city"),
        normalize_text("occup").alias("job"),
        sas_date("depdate").alias("departure_date"),
    ]


def eligible_arrivals(staged: DataFrame, dimension: DataFrame, aliases: DataFrame, year: int) -> DataFrame:
    """Staged rows of ``year`` whose residence is a dimension country, as fact rows
    (before the one-row-per-id step)."""
    in_year = staged.where(F.col("i94yr") == year)
    keyed = lookup_key(clean_residence(in_year, aliases), dimension, "_residence", "origin_country_id")
    return keyed.select(*arrival_fact_columns())


def keep_first_arrival(rows: DataFrame) -> DataFrame:
    """One row per ``immigration_id``: the first by the other fact columns in
    output order, ascending, NULLs last.

    Few ids repeat, so the rows are dealt by id before they are sorted: no task sorts
    a whole input file.
    """
    return first_per_key(rows.repartition("immigration_id"), ["immigration_id"], ascending_nulls_last(FACT_ORDER_COLUMNS))


def load_arrival_facts(
    staged: DataFrame, dimension: DataFrame, aliases: DataFrame, year: int = FACT_YEAR
) -> DataFrame:
    """The arrivals fact: one cleaned row per admission id of ``year``.

    Residence labels are cleaned and aliased, then resolved to the dimension
    (unknown countries are dropped).  Dates come from SAS day numbers; port,
    state, gender and occupation are normalised; mode, visa and citizenship
    labels are copied from staging.
    """
    return keep_first_arrival(eligible_arrivals(staged, dimension, aliases, year))


# ----------------------------------------------------------------- indicators


def load_indicator_facts(
    panel: DataFrame,
    dimension: DataFrame,
    aliases: DataFrame,
    years: Sequence[int],
    value_col: str,
    rank_col: str,
    ascending: bool,
    indicator: str | None = None,
) -> DataFrame:
    """Wide yearly panel -> one ranked row per country, year and numeric cell.

    Names are cleaned and aliased; rows identical in name and every year cell
    collapse; unknown countries are dropped.  Each decimal cell becomes a
    32-bit value.  Ranks number each year's rows 1..n (``ascending`` for
    lower-is-better scores), ties broken by country id.
    """
    df = panel if indicator is None else panel.where(F.col("indicator") == F.lit(indicator))
    cells = {year_column(y): y for y in years}
    named = df.select(clean_name("country_name").alias("_name"), *cells)
    named = apply_aliases(named, "_name", aliases).where(F.col("_name").isNotNull()).distinct()
    keyed = lookup_key(named, dimension, "_name", "country_id")
    long = unpivot_long(keyed, ["country_id"], cells, "year", "_cell")
    values = long.select(
        "country_id", F.col("year").cast("int").alias("year"), text_to_float("_cell").alias(value_col)
    ).where(F.col(value_col).isNotNull())
    direction = F.col(value_col).asc() if ascending else F.col(value_col).desc()
    ranked = rank_within(values, ["year"], [direction, F.col("country_id").asc()], rank_col)
    return ranked.select("country_id", "year", value_col, F.col(rank_col).cast("int").alias(rank_col))


def load_gdp_facts(panel: DataFrame, dimension: DataFrame, aliases: DataFrame) -> DataFrame:
    """GDP per capita 1960-2020, ranked highest first within each year."""
    return load_indicator_facts(
        panel, dimension, aliases, GDP_YEARS, "gdp_per_capita", "gdp_per_capita_rank", ascending=False
    )


def load_human_capital_facts(panel: DataFrame, dimension: DataFrame, aliases: DataFrame) -> DataFrame:
    """Human capital index 2010-2020, ranked highest first within each year."""
    return load_indicator_facts(
        panel, dimension, aliases, CAPITAL_YEARS, "human_capital_index", "human_capital_rank", ascending=False
    )


def load_press_freedom_facts(panel: DataFrame, dimension: DataFrame, aliases: DataFrame) -> DataFrame:
    """Press freedom index rows only, ranked lowest (freest) first within each year."""
    return load_indicator_facts(
        panel,
        dimension,
        aliases,
        PRESS_YEARS,
        "press_freedom_index",
        "press_freedom_rank",
        ascending=True,
        indicator=PRESS_FREEDOM_INDICATOR,
    )


# --------------------------------------------------------------- temperatures


def load_global_temperature_facts(land: DataFrame) -> DataFrame:
    """Every global land row with its date, year and decade; only the land average
    is kept.  Repeated months and missing readings stay."""
    date = iso_date("dt")
    return land.select(
        date.alias("date"),
        F.year(date).alias("year"),
        decade_label(F.year(date)).alias("decade"),
        text_to_float("LandAverageTemperature").alias("land_avg_temperature"),
    )


def load_country_temperature_facts(
    readings: DataFrame, dimension: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Monthly country readings keyed by the dimension.

    Names are normalised, rows without a numeric reading dropped, and one row
    kept per (dt, name): lowest reading, then lowest uncertainty (NULLs last).
    Only then are quotes stripped and aliases applied, so a country and its
    alias spelling can both keep a row for one date.  Identical rows collapse
    and unknown names are dropped.

    Few readings repeat, so they are dealt by date and name before they are sorted: no
    task sorts a whole input file.
    """
    base = readings.select(
        "dt",
        normalize_text("Country").alias("_name"),
        text_to_float("AverageTemperature").alias("_reading"),
        text_to_float("AverageTemperatureUncertainty").alias("_uncertainty"),
    ).where(F.col("_reading").isNotNull())
    firsts = first_per_key(
        base.repartition("dt", "_name"), ["dt", "_name"], [F.col("_reading").asc(), F.col("_uncertainty").asc_nulls_last()]
    )
    renamed = apply_aliases(firsts.withColumn("_name", strip_quotes("_name")), "_name", aliases).distinct()
    keyed = lookup_key(renamed, dimension, "_name", "country_id")
    date = iso_date("dt")
    return keyed.select(
        date.alias("date"),
        F.year(date).alias("year"),
        decade_label(F.year(date)).alias("decade"),
        "country_id",
        F.col("_reading").alias("avg_temperature"),
    )


# --------------------------------------------------------------------- cities


def load_city_demographics_facts(cities: DataFrame) -> DataFrame:
    """City rows with normalised names and typed figures; nothing is filtered."""
    return cities.select(
        normalize_text("city").alias("city"),
        normalize_text("state").alias("state"),
        text_to_int("median_age").alias("median_age"),
        text_to_int("male_population").alias("male_population"),
        text_to_int("female_population").alias("female_population"),
        text_to_int("total_population").alias("total_population"),
        text_to_int("number_of_veterans").alias("veteran_population"),
        text_to_int("foreign_born").alias("foreign_born_population"),
        text_to_float("average_household_size").alias("average_household_size"),
        normalize_text("race").alias("race"),
        text_to_int("race_count").alias("count"),
    )


# ------------------------------------------------------------------ warehouse


def _lookup_dimension(dimension: DataFrame) -> DataFrame:
    """The dimension hinted for broadcast when its checked size allows."""
    return broadcast_if_small(dimension, DIMENSION_MAX_ROWS)


_SESSION_WAREHOUSES: dict[tuple, Warehouse] = {}


class Warehouse:
    """All tables of the data lake, derived from the raw inputs.

    Each table is built on first use and kept in the shared folder, so the
    analyses of one session share one copy of the lookups, the dimension and
    every fact instead of rebuilding them per query.  Facts are kept as Parquet:
    an analysis reads only the columns it needs.
    """

    def __init__(self, raw: RawInputs, year: int = FACT_YEAR):
        self.raw = raw
        self.spark = raw.spark
        self.year = year

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_root: str, year: int = FACT_YEAR) -> Warehouse:
        """The session's warehouse for a raw folder.

        Reused while the raw files are unchanged (same sizes, counts and
        modification times); any change gives a fresh warehouse.
        """
        raw = RawInputs(spark, raw_root)
        key = (spark.sparkContext.applicationId, raw.root, year, raw.fingerprint())
        wh = _SESSION_WAREHOUSES.get(key)
        if wh is None:
            wh = _SESSION_WAREHOUSES[key] = cls(raw, year)
        return wh

    @cached_property
    def aliases(self) -> DataFrame:
        return prepare_aliases(self.raw.country_aliases)

    @cached_property
    def codebook(self) -> DataFrame:
        return prepare_codebook(self.raw.arrival_codes)

    @cached_property
    def staged(self) -> DataFrame:
        return stage_arrivals(self.raw.arrival_records, self.codebook)

    @cached_property
    def name_sources(self) -> DataFrame:
        return country_name_sources(
            self.raw.gdp_panel,
            self.raw.capital_panel,
            self.raw.press_panel,
            self.raw.country_temperatures,
            residence_labels(self.raw.arrival_records, self.codebook),
            self.aliases,
        )

    @cached_property
    def dimension(self) -> DataFrame:
        return _lookup_dimension(materialize(build_country_dimension(self.name_sources)))

    @cached_property
    def arrivals(self) -> DataFrame:
        return store(load_arrival_facts(self.staged, self.dimension, self.aliases, self.year))

    @cached_property
    def gdp(self) -> DataFrame:
        return store(load_gdp_facts(self.raw.gdp_panel, self.dimension, self.aliases))

    @cached_property
    def human_capital(self) -> DataFrame:
        return store(load_human_capital_facts(self.raw.capital_panel, self.dimension, self.aliases))

    @cached_property
    def press_freedom(self) -> DataFrame:
        return store(load_press_freedom_facts(self.raw.press_panel, self.dimension, self.aliases))

    @cached_property
    def global_temperatures(self) -> DataFrame:
        return store(load_global_temperature_facts(self.raw.land_temperatures))

    @cached_property
    def country_temperatures(self) -> DataFrame:
        return store(
            load_country_temperature_facts(self.raw.country_temperatures, self.dimension, self.aliases)
        )

    @cached_property
    def cities(self) -> DataFrame:
        return store(load_city_demographics_facts(self.raw.city_demographics))

    def named_arrivals(self) -> DataFrame:
        """Arrivals with ``origin_country`` (the dimension name of the origin id)."""
        return attach_name(self.arrivals, self.dimension, "origin_country_id", "origin_country", keep_key=True)


class StoredWarehouse:
    """The same tables read back from a warehouse root written by ``build_warehouse``.

    All come from one version, the current one unless another is named, also if a
    newer one is published meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root
        self.tables = StoredTables(spark, root, version)

    def _read(self, table: TableSpec) -> DataFrame:
        return self.tables.read(table)

    @cached_property
    def staged(self) -> DataFrame:
        return self._read(STAGED_ARRIVALS)

    @cached_property
    def dimension(self) -> DataFrame:
        return _lookup_dimension(self._read(COUNTRY_DIMENSION))

    @cached_property
    def arrivals(self) -> DataFrame:
        return self._read(ARRIVALS_FACT)

    @cached_property
    def gdp(self) -> DataFrame:
        return self._read(GDP_FACT)

    @cached_property
    def human_capital(self) -> DataFrame:
        return self._read(HUMAN_CAPITAL_FACT)

    @cached_property
    def press_freedom(self) -> DataFrame:
        return self._read(PRESS_FREEDOM_FACT)

    @cached_property
    def global_temperatures(self) -> DataFrame:
        return self._read(GLOBAL_TEMPERATURE_FACT)

    @cached_property
    def country_temperatures(self) -> DataFrame:
        return self._read(COUNTRY_TEMPERATURE_FACT)

    @cached_property
    def cities(self) -> DataFrame:
        return self._read(CITY_FACT)

    def named_arrivals(self) -> DataFrame:
        return attach_name(self.arrivals, self.dimension, "origin_country_id", "origin_country", keep_key=True)


WAREHOUSE_TABLES = (
    STAGED_ARRIVALS,
    COUNTRY_DIMENSION,
    ARRIVALS_FACT,
    GDP_FACT,
    HUMAN_CAPITAL_FACT,
    PRESS_FREEDOM_FACT,
    GLOBAL_TEMPERATURE_FACT,
    COUNTRY_TEMPERATURE_FACT,
    CITY_FACT,
)


def refresh_tables(tables: StoredTables, raw: RawInputs, year: int = FACT_YEAR, records: DataFrame | None = None) -> None:
    """Build staging, the dimension and the seven facts from raw inputs, without publishing them.

    Staging and the dimension are written first and read back, so each fact is built
    from the stored dimension.  ``records`` takes the place of the raw arrival records.
    """
    aliases = prepare_aliases(raw.country_aliases)
    records = raw.arrival_records if records is None else records
    staged = tables.write(stage_arrivals(records, prepare_codebook(raw.arrival_codes)), STAGED_ARRIVALS)
    names = country_name_sources(
        raw.gdp_panel,
        raw.capital_panel,
        raw.press_panel,
        raw.country_temperatures,
        staged.select(F.col("i94res").alias("label")).distinct(),
        aliases,
    )
    dim = _lookup_dimension(tables.write(build_country_dimension(names), COUNTRY_DIMENSION))
    tables.write(load_arrival_facts(staged, dim, aliases, year), ARRIVALS_FACT)
    tables.write(load_gdp_facts(raw.gdp_panel, dim, aliases), GDP_FACT)
    tables.write(load_human_capital_facts(raw.capital_panel, dim, aliases), HUMAN_CAPITAL_FACT)
    tables.write(load_press_freedom_facts(raw.press_panel, dim, aliases), PRESS_FREEDOM_FACT)
    tables.write(load_global_temperature_facts(raw.land_temperatures), GLOBAL_TEMPERATURE_FACT)
    tables.write(load_country_temperature_facts(raw.country_temperatures, dim, aliases), COUNTRY_TEMPERATURE_FACT)
    tables.write(load_city_demographics_facts(raw.city_demographics), CITY_FACT)


def build_warehouse(raw: RawInputs, out_root: str, year: int = FACT_YEAR) -> DataFrame:
    """Full refresh: write staging, the dimension and the seven facts under ``out_root``.

    The nine tables are published together as the last step.  A run that stops before
    leaves the earlier version as it was, and the next run starts anew.  Returns
    ``table_name``, ``row_count``.
    """
    if out_root.rstrip("/") == raw.root:
        raise ValueError("the warehouse root must differ from the raw input folder")
    tables = StoredTables(raw.spark, out_root)
    refresh_tables(tables, raw, year)
    tables.publish()
    return table_row_counts(tables)


def table_row_counts(tables: StoredTables) -> DataFrame:
    """``table_name``, ``row_count`` of each table of a warehouse."""
    counts = None
    for table in WAREHOUSE_TABLES:
        part = tables.read(table).agg(F.count(F.lit(1)).alias("row_count"))
        part = part.select(F.lit(table.name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def null_cells(tables: StoredTables) -> DataFrame:
    """``table_name``, ``row_count`` and ``null_cells`` (over all columns) of each table of a warehouse."""
    counts = []
    for table in WAREHOUSE_TABLES:
        nulls = functools.reduce(operator.add, (F.count_if(F.col(column).isNull()) for column in table.columns))
        counts.append(
            tables.read(table).select(*table.columns).agg(F.count("*").alias("row_count"), nulls.alias("null_cells"))
            .select(F.lit(table.name).alias("table_name"), "row_count", "null_cells")
        )
    return functools.reduce(DataFrame.unionByName, counts)


def publish_release(raw: RawInputs, root: str, year: int = FACT_YEAR, newest_month: bool = True) -> int:
    """Publish all nine tables as a new version and return its number.

    Without the ``newest_month``, the arrival records of the latest file of ``year`` are left out.
    """
    records = raw.arrival_records
    if not newest_month:
        latest = records.where(F.col("i94yr") == year).agg(F.max("i94mon")).first()[0]
        newest = F.coalesce((F.col("i94yr") == year) & (F.col("i94mon") == F.lit(latest)), F.lit(False))
        records = records.where(~newest)
    tables = StoredTables(raw.spark, root)
    refresh_tables(tables, raw, year, records)
    return tables.publish()


def row_digests(rows: DataFrame) -> DataFrame:
    """Two 64-bit hashes of each row over all its columns, the second in reverse order.

    Hashing passes over NULLs, so the columns that are NULL are hashed too.
    """
    columns = [F.col(c) for c in rows.columns]
    nulls = [column.isNull() for column in columns]
    return rows.select(
        F.xxhash64(*nulls, *columns).alias("_digest"), F.xxhash64(*columns[::-1], *nulls).alias("_other_digest")
    )


def compare_releases(spark: SparkSession, root: str, previous: int, current: int) -> DataFrame:
    """Per table, its rows in two versions of a warehouse and how many came and went.

    Rows are compared in all columns, NULL equal to NULL; repeated rows count each time.
    A 128-bit digest of all columns stands for a row, so that whole rows are not shuffled.
    """
    before, after = StoredTables(spark, root, previous), StoredTables(spark, root, current)
    changes = []
    for table in WAREHOUSE_TABLES:
        signed = row_digests(before.read(table)).withColumn("_old", F.lit(1)).unionByName(
            row_digests(after.read(table)).withColumn("_old", F.lit(0))
        )
        rows = signed.groupBy("_digest", "_other_digest").agg(F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new"))
        sums = {
            "previous_rows": F.col("old"),
            "current_rows": F.col("new"),
            "added_rows": F.greatest(F.col("new") - F.col("old"), F.lit(0)),
            "removed_rows": F.greatest(F.col("old") - F.col("new"), F.lit(0)),
        }
        totals = rows.agg(*(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()))
        changes.append(totals.select(F.lit(table.name).alias("table_name"), *sums))
    return functools.reduce(DataFrame.unionByName, changes)


# ------------------------------------------------------- runs from raw folders


def warehouse_root(spark: SparkSession, raw_root: str) -> str:
    """Stable warehouse folder for a raw input folder, below the shared folder.

    The same raw folder always maps to the same warehouse, so reruns replace
    the earlier tables instead of piling up copies.
    """
    digest = hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/portolan-warehouse-{digest}"


def stage_arrivals_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the staging table for a raw folder and return it as stored."""
    raw = RawInputs(spark, raw_root)
    staged = stage_arrivals(raw.arrival_records, prepare_codebook(raw.arrival_codes))
    return write_stored(staged, warehouse_root(spark, raw_root), STAGED_ARRIVALS)


def _country_facts(raw: RawInputs, dimension: DataFrame, tables: StoredTables) -> dict[str, Callable[[], DataFrame]]:
    """How to build each fact that refers to the country dimension; arrivals go through the staging table."""
    aliases = prepare_aliases(raw.country_aliases)

    def arrivals() -> DataFrame:
        staged = tables.write(stage_arrivals(raw.arrival_records, prepare_codebook(raw.arrival_codes)), STAGED_ARRIVALS)
        return load_arrival_facts(staged, dimension, aliases)

    return {
        ARRIVALS_FACT.name: arrivals,
        GDP_FACT.name: lambda: load_gdp_facts(raw.gdp_panel, dimension, aliases),
        HUMAN_CAPITAL_FACT.name: lambda: load_human_capital_facts(raw.capital_panel, dimension, aliases),
        PRESS_FREEDOM_FACT.name: lambda: load_press_freedom_facts(raw.press_panel, dimension, aliases),
        COUNTRY_TEMPERATURE_FACT.name: lambda: load_country_temperature_facts(
            raw.country_temperatures, dimension, aliases
        ),
    }


COUNTRY_FACTS = (ARRIVALS_FACT, GDP_FACT, HUMAN_CAPITAL_FACT, PRESS_FREEDOM_FACT, COUNTRY_TEMPERATURE_FACT)


def refresh_dimension(raw: RawInputs, root: str, wanted: TableSpec | None = None) -> StoredTables:
    """Bring the stored country dimension up to date, and write the ``wanted`` fact with its ids.

    A dimension that still holds exactly the current names stays as it is.  Otherwise
    ids move, so every fact stored with the old ids is rebuilt too.  All of it is
    published in one step.
    """
    tables = StoredTables(raw.spark, root)
    names = country_name_sources(
        raw.gdp_panel,
        raw.capital_panel,
        raw.press_panel,
        raw.country_temperatures,
        residence_labels(raw.arrival_records, prepare_codebook(raw.arrival_codes)),
        prepare_aliases(raw.country_aliases),
    )
    current = materialize(build_country_dimension(names))
    outdated = {wanted.name} if wanted else set()
    stored = tables.read(COUNTRY_DIMENSION) if COUNTRY_DIMENSION in tables else None
    if stored is None or not (stored.exceptAll(current).isEmpty() and current.exceptAll(stored).isEmpty()):
        tables.write(current, COUNTRY_DIMENSION)
        outdated |= {table.name for table in COUNTRY_FACTS if table in tables}
    build = _country_facts(raw, _lookup_dimension(current), tables)
    for table in COUNTRY_FACTS:
        if table.name in outdated:
            tables.write(build[table.name](), table)
    tables.publish()
    return tables


def _load_country_fact(spark: SparkSession, raw_root: str, table: TableSpec) -> DataFrame:
    """Write one fact with the ids of the stored dimension; return it as stored."""
    return refresh_dimension(RawInputs(spark, raw_root), warehouse_root(spark, raw_root), table).read(table)


def build_country_dimension_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Bring the country dimension up to date; return it as stored."""
    return refresh_dimension(RawInputs(spark, raw_root), warehouse_root(spark, raw_root)).read(COUNTRY_DIMENSION)


def load_arrival_facts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write the arrivals fact for a raw folder and return it as stored."""
    return _load_country_fact(spark, raw_root, ARRIVALS_FACT)


def load_gdp_facts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return _load_country_fact(spark, raw_root, GDP_FACT)


def load_human_capital_facts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return _load_country_fact(spark, raw_root, HUMAN_CAPITAL_FACT)


def load_press_freedom_facts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return _load_country_fact(spark, raw_root, PRESS_FREEDOM_FACT)


def load_global_temperature_facts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = RawInputs(spark, raw_root)
    return write_stored(load_global_temperature_facts(raw.land_temperatures), warehouse_root(spark, raw_root), GLOBAL_TEMPERATURE_FACT)


def load_country_temperature_facts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return _load_country_fact(spark, raw_root, COUNTRY_TEMPERATURE_FACT)


def load_city_demographics_facts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    raw = RawInputs(spark, raw_root)
    return write_stored(load_city_demographics_facts(raw.city_demographics), warehouse_root(spark, raw_root), CITY_FACT)


def build_warehouse_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Full refresh of the warehouse for a raw folder; rows per written table."""
    return build_warehouse(RawInputs(spark, raw_root), warehouse_root(spark, raw_root))


def publish_warehouse_release_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish a release without the newest monthly arrivals file and one with it; what changed."""
    raw, root = RawInputs(spark, raw_root), f"{warehouse_root(spark, raw_root)}/releases"
    return compare_releases(spark, root, publish_release(raw, root, newest_month=False), publish_release(raw, root))
