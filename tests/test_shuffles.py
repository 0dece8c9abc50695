"""Large arrival tables: what one task must hold, and how often rows are moved."""

from pyspark.sql import functions as F

from portolan.operators.cleaning import prepare_aliases
from portolan.plans.audits import duplicate_arrival_ids, profile_arrival_nulls
from portolan.plans.warehouse import keep_first_arrival, load_country_temperature_facts, row_digests
from portolan.sources.catalog import ARRIVAL_RECORDS, ARRIVALS_FACT
from rawdata import arrival


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def before_first_exchange(df):
    """The steps that run on whole input files."""
    return plan(df).rsplit("Exchange", 1)[1]


def raw_arrivals(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in ARRIVAL_RECORDS.columns) for r in rows], ARRIVAL_RECORDS.schema)


def test_first_arrivals_are_not_sorted_by_input_file(spark):
    first = keep_first_arrival(spark.createDataFrame([], ARRIVALS_FACT.schema).union(spark.createDataFrame([], ARRIVALS_FACT.schema)))
    assert "Sort" in plan(first) and "Sort" not in before_first_exchange(first)


def test_temperature_readings_are_not_sorted_by_input_file(spark):
    readings = spark.createDataFrame(
        [("2000-01-01", "2.5", "1", "Peru"), ("2000-01-01", "1.5", None, " peru"), ("2000-02-01", "x", "1", "Peru")],
        "dt string, AverageTemperature string, AverageTemperatureUncertainty string, Country string",
    )
    dimension = F.broadcast(spark.createDataFrame([(1, "PERU")], "country_id int, country_name string"))
    aliases = prepare_aliases(spark.createDataFrame([], "variant string, canonical string"))
    facts = load_country_temperature_facts(readings, dimension, aliases)
    assert [(str(r.date), r.avg_temperature) for r in facts.collect()] == [("2000-01-01", 1.5)]
    assert "WindowGroupLimit" not in plan(facts).rsplit("REPARTITION_BY_COL", 1)[1]


def test_duplicate_ids_move_rows_once(spark):
    rows = [arrival(1), arrival(1), arrival(1, i94mon=5.0), arrival(1, i94yr=None), arrival(2), arrival(3, i94mon=None), arrival(3)]
    found = duplicate_arrival_ids(raw_arrivals(spark, rows))
    assert sorted(map(tuple, found.collect())) == [(1, 4, 3, 1, 2), (3, 2, 2, 1, 1)]
    assert plan(duplicate_arrival_ids(raw_arrivals(spark, rows))).count("Exchange") == 1


def test_profile_counts_values_in_moderate_tasks(spark):
    assert "Aggregate" not in before_first_exchange(profile_arrival_nulls(raw_arrivals(spark, [arrival(1)])))


def test_row_digests_tell_nulls_apart(spark):
    rows = [("a", None), (None, "a"), (None, None), ("", "a"), ("a", ""), ("ab", "c"), ("a", "bc"), ("a", None)]
    assert row_digests(spark.createDataFrame(rows, "x string, y string")).distinct().count() == 7
