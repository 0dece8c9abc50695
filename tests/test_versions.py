"""Stored tables change together, or not at all."""

import pytest

from portolan.plans import warehouse
from portolan.sources.catalog import RawInputs
from portolan.sources.tables import SchemaError, spec
from portolan.sources.versions import StoredTables, versions
from rawdata import CODES, arrival, write_raw

NAMES = spec("a.names", [("id", "int"), ("name", "string")])
DAYS = spec("a.days", [("id", "int"), ("day", "string")], ["day"])


def rows(tables, table):
    return sorted(map(tuple, tables.read(table).collect()), key=str)


def test_a_change_is_seen_when_it_is_published(spark, scratch_dir):
    first = StoredTables(spark, scratch_dir)
    first.write(spark.createDataFrame([(1, "a")], NAMES.schema), NAMES)
    first.replace(spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], DAYS.schema), DAYS, [])
    assert NAMES not in StoredTables(spark, scratch_dir)
    assert first.publish() == first.publish() == 1  # nothing new, no new version
    second, stopped = StoredTables(spark, scratch_dir), StoredTables(spark, scratch_dir)
    stopped.write(spark.createDataFrame([(9, "lost")], NAMES.schema), NAMES)
    second.replace(spark.createDataFrame([(2, "z")], DAYS.schema), DAYS, ["y", "z", None])
    assert rows(StoredTables(spark, scratch_dir), DAYS) == [(1, "x"), (2, "y"), (3, None)]
    second.publish()
    now = StoredTables(spark, scratch_dir)
    assert rows(now, DAYS) == [(1, "x"), (2, "z")] and rows(now, NAMES) == [(1, "a")]
    assert rows(StoredTables(spark, scratch_dir, 1), DAYS) == [(1, "x"), (2, "y"), (3, None)]
    with pytest.raises(RuntimeError):
        stopped.publish()
    with pytest.raises(SchemaError):
        StoredTables(spark, scratch_dir, 7)


def test_a_refresh_that_stops_leaves_the_earlier_warehouse(spark, scratch_dir, monkeypatch):
    tables = {"arrival_records": [arrival(1)], "arrival_codes": CODES}
    root = f"{scratch_dir}/warehouse"
    warehouse.build_warehouse(RawInputs(spark, write_raw(spark, f"{scratch_dir}/one", tables)), root)
    more = RawInputs(spark, write_raw(spark, f"{scratch_dir}/two", tables | {"gdp_panel": [dict(country_name="AAA", y2016="1")]}))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "load_gdp_facts", stop)
        warehouse.build_warehouse(more, root)
    assert [r.origin_country for r in warehouse.StoredWarehouse(spark, root).named_arrivals().collect()] == ["OSTRAVIA"]
    warehouse.build_warehouse(more, root)
    assert warehouse.StoredWarehouse(spark, root).gdp.count() == 1
    assert versions(spark, root) == [1, 2]
