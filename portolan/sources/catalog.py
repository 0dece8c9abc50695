"""Declared raw inputs and stored tables of the arrivals data lake.

Raw inputs are read by column name; stored tables are written through their
specs, so every write conforms its columns and types.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.sources.tables import TableSpec, conform, spec
from portolan.sources.versions import StoredTables, file_system

CODED_COLUMNS: tuple[str, ...] = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa")
"""Arrival columns that hold codebook codes; the code set carries the column's name."""

NUMERIC_CODED_COLUMNS = frozenset({"i94cit", "i94res", "i94mode", "i94visa"})
"""Coded columns exported as doubles (matched as integer text)."""

ARRIVAL_RECORDS = spec(
    "arrival_records",
    [
        ("cicid", "bigint"), ("i94yr", "double"), ("i94mon", "double"), ("i94cit", "double"),
        ("i94res", "double"), ("i94port", "string"), ("arrdate", "double"), ("depdate", "double"),
        ("i94mode", "double"), ("i94addr", "string"), ("i94visa", "double"), ("occup", "string"),
        ("biryear", "double"), ("gender", "string"), ("admnum", "bigint"), ("airline", "string"),
        ("fltno", "string"), ("visatype", "string"), ("dtadfile", "string"),
    ],
)
"""All 19 exported arrival columns (the jobs use the first 14 plus ``dtadfile``)."""

ARRIVAL_CODES = spec("arrival_codes", [("code_set", "string"), ("code", "string"), ("label", "string")])
COUNTRY_ALIASES = spec("country_aliases", [("variant", "string"), ("canonical", "string")])

GDP_YEARS = tuple(range(1960, 2021))
CAPITAL_YEARS = tuple(range(2010, 2021))
PRESS_YEARS = tuple(y for y in range(2001, 2020) if y not in (2010, 2011))


def year_column(year: int) -> str:
    """Name of a panel's year column (``yNNNN`` holds year NNNN)."""
    return f"y{year}"


GDP_PANEL = spec("gdp_panel", [("country_name", "string")] + [(year_column(y), "string") for y in GDP_YEARS])
CAPITAL_PANEL = spec(
    "capital_panel", [("country_name", "string")] + [(year_column(y), "string") for y in CAPITAL_YEARS]
)
PRESS_PANEL = spec(
    "press_panel",
    [("country_name", "string"), ("indicator", "string")] + [(year_column(y), "string") for y in PRESS_YEARS],
)
LAND_MEASURES = (
    "LandAverageTemperature",
    "LandAverageTemperatureUncertainty",
    "LandMaxTemperature",
    "LandMaxTemperatureUncertainty",
    "LandMinTemperature",
    "LandMinTemperatureUncertainty",
    "LandAndOceanAverageTemperature",
    "LandAndOceanAverageTemperatureUncertainty",
)
LAND_TEMPERATURES = spec("land_temperatures", [("dt", "string")] + [(m, "string") for m in LAND_MEASURES])
COUNTRY_TEMPERATURES = spec(
    "country_temperatures",
    [("dt", "string"), ("AverageTemperature", "string"), ("AverageTemperatureUncertainty", "string"), ("Country", "string")],
)
CITY_DEMOGRAPHICS = spec(
    "city_demographics",
    [
        ("city", "string"), ("state", "string"), ("median_age", "string"), ("male_population", "string"),
        ("female_population", "string"), ("total_population", "string"), ("number_of_veterans", "string"),
        ("foreign_born", "string"), ("average_household_size", "string"), ("state_code", "string"),
        ("race", "string"), ("race_count", "string"),
    ],
)

RAW_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        ARRIVAL_RECORDS, ARRIVAL_CODES, COUNTRY_ALIASES, GDP_PANEL, CAPITAL_PANEL, PRESS_PANEL,
        LAND_TEMPERATURES, COUNTRY_TEMPERATURES, CITY_DEMOGRAPHICS,
    )
}

# ---------------------------------------------------------------- stored tables

STAGED_ARRIVALS = spec(
    "staging.arrivals",
    [
        ("cicid", "bigint"), ("i94yr", "int"), ("i94mon", "int"), ("i94cit", "string"), ("i94res", "string"),
        ("i94port", "string"), ("arrdate", "int"), ("depdate", "int"), ("i94mode", "string"),
        ("i94addr", "string"), ("i94visa", "string"), ("occup", "string"), ("biryear", "int"),
        ("gender", "string"),
    ],
)
COUNTRY_DIMENSION = spec("dimension.country", [("country_id", "int"), ("country_name", "string")])
ARRIVALS_FACT = spec(
    "fact.arrivals",
    [
        ("immigration_id", "bigint"), ("birth_year", "int"), ("gender", "string"), ("origin_country_id", "int"),
        ("arrival_date", "date"), ("transportation_type", "string"), ("visa_type", "string"),
        ("origin_city", "string"), ("destination_city", "string"), ("residence_city", "string"),
        ("job", "string"), ("departure_date", "date"),
    ],
)
GDP_FACT = spec(
    "fact.gdp_per_capita",
    [("country_id", "int"), ("year", "int"), ("gdp_per_capita", "float"), ("gdp_per_capita_rank", "int")],
)
HUMAN_CAPITAL_FACT = spec(
    "fact.human_capital_index",
    [("country_id", "int"), ("year", "int"), ("human_capital_index", "float"), ("human_capital_rank", "int")],
)
PRESS_FREEDOM_FACT = spec(
    "fact.press_freedom_index",
    [("country_id", "int"), ("year", "int"), ("press_freedom_index", "float"), ("press_freedom_rank", "int")],
)
GLOBAL_TEMPERATURE_FACT = spec(
    "fact.global_temperatures",
    [("date", "date"), ("year", "int"), ("decade", "string"), ("land_avg_temperature", "float")],
    partition_cols=("decade",),
)
COUNTRY_TEMPERATURE_FACT = spec(
    "fact.country_temperatures",
    [("date", "date"), ("year", "int"), ("decade", "string"), ("country_id", "int"), ("avg_temperature", "float")],
    partition_cols=("decade",),
)
CITY_FACT = spec(
    "fact.city_demographics",
    [
        ("city", "string"), ("state", "string"), ("median_age", "int"), ("male_population", "int"),
        ("female_population", "int"), ("total_population", "int"), ("veteran_population", "int"),
        ("foreign_born_population", "int"), ("average_household_size", "float"), ("race", "string"),
        ("count", "int"),
    ],
)


ROW_ID = "_row"
"""Column identifying a raw row by its file and position in the file."""


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than a single file."""
    fs, hadoop_path = file_system(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def path_fingerprint(spark: SparkSession, path: str) -> tuple:
    """(size, file count, modification time) of ``path``; changes when its files do."""
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        return (path, None)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (path, int(summary.getLength()), int(summary.getFileCount()), int(status.getModificationTime()))


class RawInputs:
    """The raw exports under one folder, one Parquet table per input.

    Each property reads the table by column name and keeps only its declared
    columns (an absent declared column raises).  Nothing is read until used.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def fingerprint(self) -> tuple:
        """Fingerprint of every raw table file; equal fingerprints mean unchanged inputs."""
        return tuple(path_fingerprint(self.spark, self.path(name)) for name in RAW_TABLES)

    def read(self, name: str, row_ids: bool = False) -> DataFrame:
        """A raw table as stored, every column kept.

        With ``row_ids`` a ``_row`` column (file path and row position) identifies
        each raw row; it is the same on every evaluation, with no copy of the data.
        """
        df = self.spark.read.parquet(self.path(name))
        if row_ids:
            df = df.withColumn(
                ROW_ID,
                F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index")),
            )
        return df

    def arrival_records_with_row_ids(self) -> DataFrame:
        """Declared arrival columns plus the raw row identity ``_row``."""
        return conform(self.read("arrival_records", row_ids=True), RAW_TABLES["arrival_records"], keep=[ROW_ID])

    def declared(self, name: str) -> DataFrame:
        """A raw table reduced to its declared columns."""
        return conform(self.read(name), RAW_TABLES[name])

    @cached_property
    def arrival_records(self) -> DataFrame:
        return self.declared("arrival_records")

    @cached_property
    def arrival_codes(self) -> DataFrame:
        return self.declared("arrival_codes")

    @cached_property
    def country_aliases(self) -> DataFrame:
        return self.declared("country_aliases")

    @cached_property
    def gdp_panel(self) -> DataFrame:
        return self.declared("gdp_panel")

    @cached_property
    def capital_panel(self) -> DataFrame:
        return self.declared("capital_panel")

    @cached_property
    def press_panel(self) -> DataFrame:
        return self.declared("press_panel")

    @cached_property
    def land_temperatures(self) -> DataFrame:
        return self.declared("land_temperatures")

    @cached_property
    def country_temperatures(self) -> DataFrame:
        return self.declared("country_temperatures")

    @cached_property
    def city_demographics(self) -> DataFrame:
        return self.declared("city_demographics")


CITY_HEADERS = {
    "city": "City", "state": "State", "median_age": "Median Age", "male_population": "Male Population",
    "female_population": "Female Population", "total_population": "Total Population",
    "number_of_veterans": "Number of Veterans", "foreign_born": "Foreign-born",
    "average_household_size": "Average Household Size", "state_code": "State Code", "race": "Race",
    "race_count": "Count",
}
CSV_SEPARATORS = {
    "gdp_panel": ",", "capital_panel": ",", "press_panel": ",", "land_temperatures": ",", "country_temperatures": ",",
    "city_demographics": ";",
}
"""The raw tables that sources deliver as CSV exports, with their separators."""

QUOTED_EMPTY = "\u0001"
"""Stands for a quoted empty cell while a file is read."""


def csv_header(table: str, column: str) -> str:
    """The header under which a CSV export has a declared column."""
    if table == "city_demographics":
        return CITY_HEADERS[column]
    if table.endswith("_panel"):
        return {"country_name": "Country Name", "indicator": "Indicator"}.get(column, column.removeprefix("y"))
    return column


class DeliveredInputs(RawInputs):
    """Raw inputs as their sources deliver them: six as CSV files, the others as Parquet.

    CSV columns are found by their headers, in any order; undeclared ones and a byte-order
    mark are ignored.  Cells are kept as they are, with separators, quotes and line breaks.
    An unquoted empty cell is NULL, a quoted one is empty text.
    """

    def __init__(self, spark: SparkSession, root: str, csv_root: str):
        super().__init__(spark, root)
        self.csv_root = csv_root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.csv_root}/{name}.csv" if name in CSV_SEPARATORS else super().path(name)

    def read(self, name: str, row_ids: bool = False) -> DataFrame:
        if name not in CSV_SEPARATORS:
            return super().read(name, row_ids)
        cells = self.spark.read.csv(
            self.path(name), sep=CSV_SEPARATORS[name], header=True, escape='"', multiLine=True, emptyValue=QUOTED_EMPTY,
            maxCharsPerColumn=-1,
        )
        columns = {csv_header(name, column): column for column in RAW_TABLES[name].columns}
        found = {header: columns.get(header.lstrip("\ufeff").strip('"')) for header in cells.columns}
        quoted = F.lit(QUOTED_EMPTY)
        return cells.select(
            *(F.when(F.col(f"`{h}`") == quoted, "").otherwise(F.col(f"`{h}`")).alias(c) for h, c in found.items() if c)
        )


def read_stored(spark: SparkSession, root: str, table: TableSpec) -> DataFrame:
    """Read the current version of a stored table, conformed to its spec."""
    return StoredTables(spark, root).read(table)


def write_stored(df: DataFrame, root: str, table: TableSpec) -> DataFrame:
    """Publish ``df`` as the new content of one stored table; returns it as stored."""
    tables = StoredTables(df.sparkSession, root)
    stored = tables.write(df, table)
    tables.publish()
    return stored
