"""Deliveries as CSV, releases of the warehouse, and the audit of stored tables; expected rows worked out by hand."""

import pytest

from portolan.plans import warehouse
from portolan.plans.audits import TABLE_KEYS, audit_warehouse
from portolan.sources.catalog import ARRIVALS_FACT, CITY_FACT, COUNTRY_DIMENSION, GDP_FACT, DeliveredInputs, RawInputs
from portolan.sources.tables import SchemaError
from portolan.sources.versions import StoredTables
from rawdata import CODES, arrival, write_raw


def test_csv_cells_survive_and_columns_bind_by_header(spark, scratch_dir):
    cities = '''﻿"Race";Extra;City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Count
"G;1";x;" two
lines ";"say ""hi""";"";;3;4;5;6;7;ST;8
'''
    panel = "2010,Country Name," + ",".join(str(y) for y in range(2011, 2021)) + ",\n1.5,Ostravia" + "," * 11 + "\n"
    for name, text in (("city_demographics", cities), ("capital_panel", panel), ("gdp_panel", "Country Name,1960\na,1\n")):
        with open(f"{scratch_dir}/{name}.csv", "w", newline="") as file:
            file.write(text)
    raw = DeliveredInputs(spark, scratch_dir, scratch_dir)
    row = raw.city_demographics.first()
    assert (row.race, row.city, row.state, row.median_age, row.male_population) == ("G;1", " two\nlines ", 'say "hi"', "", None)
    assert (row.female_population, row.race_count) == ("3", "8")
    assert raw.capital_panel.first().asDict() == {"country_name": "Ostravia", "y2010": "1.5"} | {f"y{y}": None for y in range(2011, 2021)}
    with pytest.raises(SchemaError):
        raw.gdp_panel


def test_releases_tell_what_the_newest_file_changed(spark, scratch_dir):
    rows = [arrival(1, i94mon=4.0), arrival(1, i94mon=5.0, gender="A"), arrival(2, i94mon=5.0), arrival(3, i94yr=2015.0, i94mon=12.0)]
    raw = RawInputs(spark, write_raw(spark, f"{scratch_dir}/raw", {"arrival_records": rows, "arrival_codes": CODES}))
    root = f"{scratch_dir}/releases"
    first, second = (warehouse.publish_release(raw, root, newest_month=newest) for newest in (False, True))
    changes = {r.table_name: tuple(r)[1:] for r in warehouse.compare_releases(spark, root, first, second).collect()}
    assert len(changes) == 9
    assert changes["staging.arrivals"] == (2, 4, 2, 0)
    assert changes["fact.arrivals"] == (1, 2, 2, 1)  # the kept row of id 1 is another one now
    assert changes["dimension.country"] == (1, 1, 0, 0) and changes["fact.gdp_per_capita"] == (0, 0, 0, 0)


def test_audit_counts_missing_repeated_and_unknown_keys(spark, scratch_dir):
    tables = StoredTables(spark, scratch_dir)
    for table in TABLE_KEYS:
        tables.write(spark.createDataFrame([], table.schema), table)

    def fill(table, rows):
        full = [tuple(row.get(column) for column in table.columns) for row in rows]
        tables.write(spark.createDataFrame(full, table.schema), table)

    fill(COUNTRY_DIMENSION, [dict(country_id=1, country_name="A"), dict(country_id=2, country_name="A"), dict(country_id=3)])
    fill(GDP_FACT, [dict(country_id=1, year=y) for y in (2000, 2000, 2000, 2001)] + [dict(country_id=9, year=1), dict(year=1)])
    fill(ARRIVALS_FACT, [dict(immigration_id=i, origin_country_id=c) for i, c in ((1, 1), (1, 7), (None, None))])
    fill(CITY_FACT, [dict(city="c", state="s", race="r")] * 2)
    before = dict(tables.entries)
    found = {r.table_name: tuple(r)[1:] for r in audit_warehouse(tables).collect()}
    assert tables.entries == before
    assert found == {
        "staging.arrivals": (0, None, None, None), "dimension.country": (3, 1, 1, None), "fact.arrivals": (3, 1, 1, 2),
        "fact.gdp_per_capita": (6, 1, 2, 2), "fact.human_capital_index": (0, 0, 0, 0), "fact.press_freedom_index": (0, 0, 0, 0),
        "fact.global_temperatures": (0, 0, 0, None), "fact.country_temperatures": (0, 0, 0, 0), "fact.city_demographics": (2, 0, 1, None),
    }
