"""Reads and writes through table specs: CSV by column name, Parquet round trips."""

import os

import pytest

from portolan.functions import map_lookup
from portolan.sources.tables import SchemaError, conform, read_table, spec, validate_partitioning, write_table

PANEL = spec("panel", [("Country Name", "string"), ("2016", "float"), ("2017", "float")])
CITIES = spec("cities", [("City", "string"), ("Median Age", "int"), ("Count", "int")])


def test_csv_binds_by_name_with_extra_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "panel.csv")
    # Made-up panel: byte-order mark, quoted name with a comma, undeclared columns, trailing comma.
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('"Country Name","Code","2016","Note","2017",\n')
        f.write('"Ostravia, Rep.","OST","1.5","x","",\n')
        f.write('"Velda","VEL","n/a","y","2.25",\n')
    rows = read_table(spark, path, PANEL, data_format="csv").collect()
    assert [tuple(r) for r in rows] == [("Ostravia, Rep.", 1.5, None), ("Velda", None, 2.25)]


def test_csv_with_semicolons_truncates_integers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cities.csv")
    with open(path, "w") as f:
        f.write("City;State;Median Age;Count\nAlba;S1;33.8;10\nBrava;S2;-33.8;x\n")
    rows = read_table(spark, path, CITIES, data_format="csv", sep=";").collect()
    assert [tuple(r) for r in rows] == [("Alba", 33, 10), ("Brava", -33, None)]


def test_missing_declared_column_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "short.csv")
    with open(path, "w") as f:
        f.write("City;Count\nAlba;1\n")
    with pytest.raises(SchemaError):
        read_table(spark, path, CITIES, data_format="csv", sep=";")


def test_partitioned_write_round_trip_and_unknown_partition(spark, scratch_dir):
    table = spec("t", [("k", "string"), ("decade", "string"), ("v", "int")], partition_cols=("decade",))
    df = spark.createDataFrame([("a", "1750s", 1), ("b", None, 2), ("c", "1990s", 3)], "k string, decade string, v int")
    write_table(df, os.path.join(scratch_dir, "t"), table)
    back = read_table(spark, os.path.join(scratch_dir, "t"), table)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with pytest.raises(SchemaError):
        validate_partitioning(table, ["nope"])
    nested = validate_partitioning(table, ["decade", "k"])
    write_table(df, os.path.join(scratch_dir, "n"), nested)
    assert sorted(os.listdir(os.path.join(scratch_dir, "n", "decade=1750s"))) == ["k=a"]


def test_map_lookup(spark):
    df = spark.createDataFrame([("1",), ("9",), (None,)], "c string")
    out = df.select(map_lookup("c", {"1": "AIR", "2": "SEA"})).collect()
    assert [r[0] for r in out] == ["AIR", None, None]


def test_text_converts_at_full_width(spark):
    table = spec("wide", [("a", "bigint"), ("b", "double"), ("c", "int")])
    rows = [("3000000000", "0.1", "3000000000"), ("-9007199254740993.9", "1.", "-.5"), ("x", "1e3", "")]
    found = conform(spark.createDataFrame(rows, "a string, b string, c string"), table).collect()
    assert [tuple(r) for r in found] == [(3000000000, 0.1, None), (-9007199254740993, 1.0, 0), (None, None, None)]
