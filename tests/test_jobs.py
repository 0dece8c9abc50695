"""Table-building jobs and analyses on small built raw folders with odd rows."""

from portolan.plans import arrivals, audits, cities, climate
from portolan.plans.warehouse import (
    StoredWarehouse,
    Warehouse,
    build_warehouse,
    build_warehouse_from_raw,
    load_arrival_facts_from_raw,
    load_gdp_facts_from_raw,
    warehouse_root,
)
from portolan.sources.catalog import RawInputs
from rawdata import ALIASES, CODES, arrival, write_raw


def test_arrival_fact_rules(spark, scratch_dir):
    rows = [
        arrival(7, i94yr=2015.0, i94mon=12.0),
        arrival(7, i94mon=1.0),
        arrival(7, i94mon=2.0),
        arrival(8, i94res=102.0, gender=" m "),   # mixed-case label still resolves
        arrival(9, i94res=999.0),                  # unknown code -> UNKNOWN country
        arrival(10, i94res=None, depdate=0.0, arrdate=0.0),
        arrival(11, i94res=103.0, i94visa=3.0),    # aliased residence
    ]
    raw = write_raw(spark, scratch_dir, {"arrival_records": rows, "arrival_codes": CODES, "country_aliases": ALIASES})
    wh = Warehouse.from_raw(spark, raw)
    names = {r.country_id: r.country_name for r in wh.dimension.collect()}
    assert sorted(names.values()) == ["GARRINOR", "OSTRAVIA", "UNKNOWN", "VELDA"]
    fact = {r.immigration_id: r for r in wh.named_arrivals().collect()}
    assert sorted(fact) == [7, 8, 9, 10, 11]
    assert fact[8].origin_country == "GARRINOR" and fact[8].gender == "M"
    assert fact[9].origin_country == "UNKNOWN" and fact[10].origin_country == "UNKNOWN"
    assert fact[10].arrival_date is None and fact[10].departure_date is None
    assert fact[11].origin_country == "VELDA" and fact[11].visa_type == "STUDENT"
    staged = audits.staged_with_row_ids(wh.raw, wh.codebook)
    quarantined = sorted(map(tuple, audits.quarantine_rejected_arrivals(staged, wh.dimension, wh.aliases).collect()))
    assert quarantined == [(7, 2015, "year"), (7, 2016, "duplicate")]
    assert wh.arrivals.count() + len(quarantined) == len(rows)


def test_longest_stays_support_bound(spark, scratch_dir):
    rows = [arrival(1, depdate=20549.0), arrival(2, depdate=20543.0), arrival(3, depdate=None)]
    raw = write_raw(spark, scratch_dir, {"arrival_records": rows, "arrival_codes": CODES})
    named = Warehouse.from_raw(spark, raw).named_arrivals()
    assert [tuple(r) for r in arrivals.longest_stays(named, min_count=1).collect()] == [("OSTRAVIA", 1.0, 2)]
    assert arrivals.longest_stays(named, min_count=2).count() == 0


def test_visa_share_counts_unknown_types(spark, scratch_dir):
    rows = [arrival(1, i94visa=3.0)] + [arrival(i, i94visa=9.0) for i in range(2, 5)]
    raw = write_raw(spark, scratch_dir, {"arrival_records": rows, "arrival_codes": CODES})
    named = Warehouse.from_raw(spark, raw).named_arrivals()
    counts = arrivals.visa_type_counts(named).collect()
    assert {r.visa_type: r["count"] for r in counts} == {"STUDENT": 1, "UNKNOWN": 3}
    mix = named.groupBy("origin_country", "visa_type").count()
    from portolan.operators.measures import share_of_total

    shares = share_of_total(mix, ["origin_country"], "count", "t", "w").where("visa_type = 'STUDENT'").first()
    assert shares.w == 0.25


def test_country_temperatures_alias_keeps_both_rows(spark, scratch_dir):
    temps = [
        dict(dt="2000-01-01", AverageTemperature="1.0", Country="X"),
        dict(dt="2000-01-01", AverageTemperature="2.0", Country=" x (mainland)"),
        dict(dt="2000-01-01", AverageTemperature="", Country="X"),
        dict(dt="2000-02-01", AverageTemperature=None, Country="X"),
        dict(dt="2000-02-01", AverageTemperature="3.0", AverageTemperatureUncertainty="0.5", Country="X"),
        dict(dt="2000-02-01", AverageTemperature="3.0", AverageTemperatureUncertainty="0.1", Country="X"),
    ]
    raw = write_raw(spark, scratch_dir, {"country_temperatures": temps, "country_aliases": ALIASES})
    wh = Warehouse.from_raw(spark, raw)
    rows = sorted((str(r.date), r.country_id, r.avg_temperature) for r in wh.country_temperatures.collect())
    assert rows == [("2000-01-01", 1, 1.0), ("2000-01-01", 1, 2.0), ("2000-02-01", 1, 3.0)]
    coldest = climate.coldest_country_decades(climate.named_readings(wh.country_temperatures, wh.dimension))
    assert [tuple(r) for r in coldest.collect()] == [("2000s", "X", 2.0)]


def test_city_analyses(spark, scratch_dir):
    def city(name, state, age, total, race, fb=None, vet=None):
        return dict(city=name, state=state, median_age=age, total_population=total, race=race,
                    foreign_born=fb, number_of_veterans=vet, state_code="ST")
    rows = [
        city("A", "S1", "30", "100", "G1"), city("A", "S1", "30", "100", "G2"), city("A", "S1", "30", "100", "G3"),
        city("B", "S1", "40.9", "300", "G1"),
        city("Big", "S2", "35", "500000", "G1", fb="10"), city("Bigger", "S2", "35", "500001", "G1", fb="10"),
    ]
    raw = write_raw(spark, scratch_dir, {"city_demographics": rows})
    facts = Warehouse.from_raw(spark, raw).cities
    assert {r.state: r.average_age for r in cities.youngest_states(facts).collect()}["S1"] == 37.5
    assert [r.city for r in cities.foreign_born_density(facts).collect()] == ["BIGGER"]


def test_build_warehouse_is_repeatable(spark, scratch_dir):
    raw = write_raw(
        spark, f"{scratch_dir}/raw",
        {"arrival_records": [arrival(1), arrival(1), arrival(2, i94yr=2015.0)], "arrival_codes": CODES,
         "country_aliases": ALIASES,
         "gdp_panel": [dict(country_name=" ostravia", y2016="5.5", y2017="n/a")],
         "land_temperatures": [dict(dt="1750-01-01", LandAverageTemperature="3.1"), dict(dt="bad")]},
    )
    first = {r.table_name: r.row_count for r in build_warehouse(RawInputs(spark, raw), f"{scratch_dir}/wh").collect()}
    second = {r.table_name: r.row_count for r in build_warehouse(RawInputs(spark, raw), f"{scratch_dir}/wh").collect()}
    assert first == second
    assert first["staging.arrivals"] == 3 and first["fact.arrivals"] == 1 and first["fact.gdp_per_capita"] == 1
    assert first["fact.global_temperatures"] == 2
    decades = StoredWarehouse(spark, f"{scratch_dir}/wh").global_temperatures.select("decade").collect()
    assert sorted(r.decade or "" for r in decades) == ["", "1750s"]


def test_single_load_keeps_countries_of_stored_arrivals(spark, scratch_dir):
    tables = {"arrival_records": [arrival(1), arrival(2, i94res=102.0)], "arrival_codes": CODES}
    raw = write_raw(spark, scratch_dir, tables)
    build_warehouse_from_raw(spark, raw)
    write_raw(spark, scratch_dir, tables | {"gdp_panel": [dict(country_name="AAA LAND", y2016="5")]})
    gdp = load_gdp_facts_from_raw(spark, raw)
    stored = StoredWarehouse(spark, warehouse_root(spark, raw))
    names = {r.immigration_id: r.origin_country for r in stored.named_arrivals().collect()}
    assert names == {1: "OSTRAVIA", 2: "GARRINOR"}
    ids = {r.country_name: r.country_id for r in stored.dimension.collect()}
    assert {r.country_id for r in gdp.collect()} == {ids["AAA LAND"]}


def test_arrivals_load_goes_through_the_staging_table(spark, scratch_dir):
    raw = write_raw(spark, scratch_dir, {"arrival_records": [arrival(1), arrival(2, i94yr=2015.0)], "arrival_codes": CODES})
    assert load_arrival_facts_from_raw(spark, raw).count() == 1
    assert StoredWarehouse(spark, warehouse_root(spark, raw)).staged.count() == 2
