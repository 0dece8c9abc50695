"""Approximate summaries stay within their stated error of the exact answers."""

import compare
from portolan.functions import days_between
from portolan.plans import arrivals, sketches
from portolan.plans.warehouse import Warehouse


def test_approx_distinct_ids(spark):
    raw = compare.data_dir("sf0.01")
    records = Warehouse.from_raw(spark, raw).raw.arrival_records
    got = sketches.approx_distinct_arrival_ids(records).first()
    exact = records.select("cicid").where("cicid IS NOT NULL").distinct().count()
    assert abs(got.ids - exact) <= 0.02 * exact
    assert got.rows == records.count()


def test_approx_distinct_origins_per_port(spark):
    named = Warehouse.from_raw(spark, compare.data_dir("sf0.01")).named_arrivals()
    approx = {r.destination_city: (r.arrivals, r.origins) for r in sketches.approx_distinct_origins_per_port(named).collect()}
    exact = {r.destination_city: (r.arrivals, r.origins) for r in arrivals.distinct_origins_per_port(named).collect()}
    assert approx.keys() == exact.keys()
    for port, (n, origins) in exact.items():
        assert approx[port][0] == n
        assert abs(approx[port][1] - origins) <= 0.05 * origins


def test_approx_stay_quantiles_rank_error(spark):
    named = Warehouse.from_raw(spark, compare.data_dir("sf0.01")).named_arrivals()
    got = {r.origin_country: r for r in sketches.approx_stay_quantiles(named).collect()}
    days = named.select("origin_country", days_between("departure_date", "arrival_date").alias("d")).where("d IS NOT NULL")
    per_origin = {}
    for r in days.collect():
        per_origin.setdefault(r.origin_country, []).append(r.d)
    assert got.keys() == per_origin.keys()
    for origin, values in per_origin.items():
        values.sort()
        n = len(values)
        tolerance = max(1, 0.01 * n)
        for q, v in ((0.5, got[origin].p50), (0.9, got[origin].p90)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tolerance + 1


def test_approx_top_origins_and_daily_counts_are_exact(spark):
    named = Warehouse.from_raw(spark, compare.data_dir("sf0.01")).named_arrivals()
    assert sketches.approx_top_origins(named).collect() == arrivals.top_origins(named).collect()
    exact = named.where("arrival_date IS NOT NULL").groupBy("destination_city", "arrival_date").count()
    got = sketches.approx_daily_port_counts(named)
    assert compare.differences([tuple(r) for r in got.collect()], [tuple(r) for r in exact.collect()]) == []
