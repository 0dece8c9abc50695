"""Approximate summaries of the arrivals, for when exact answers cost too much.

Where the keys are bounded (origins and ports come from a code book), Spark's
partial aggregation already makes the exact count the cheapest plan, and the
exact value trivially meets every error bound; those summaries use it.  Where
state would grow with the data (distinct ids, per-group quantiles, distinct
values per group) they use Spark's built-in sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions import days_between
from portolan.operators.sketches import approx_quantiles, distinct_sketches, merge_distinct_sketches
from portolan.plans.arrivals import top_origins
from portolan.plans.warehouse import RawInputs, Warehouse

DISTINCT_ID_RSD = 0.005
"""Target relative standard deviation of the distinct-id estimate."""


def approx_top_origins(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """Heavy hitters among origins.  Origins form a bounded set, so the partial
    (map-side) counts are exact and tiny; the result has no count error."""
    return top_origins(arrivals, k)


def approx_distinct_arrival_ids(records: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL ids (HyperLogLog) and the exact row count."""
    return records.agg(
        F.approx_count_distinct("cicid", DISTINCT_ID_RSD).alias("ids"), F.count(F.lit(1)).alias("rows")
    )


def approx_stay_quantiles(arrivals: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile stay (days) per origin, with the
    exact number of stays."""
    days = days_between(F.col("departure_date"), F.col("arrival_date"))
    q = arrivals.where(days.isNotNull()).groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("stays"), approx_quantiles(days, [0.5, 0.9]).alias("_q")
    )
    return q.select("origin_country", "stays", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"))


def approx_distinct_origins_per_port(arrivals: DataFrame) -> DataFrame:
    """Exact arrivals and estimated distinct origins per port of entry.

    Origins are sketched per port and arrival month (a data slice) and the
    monthly sketches merged, the same way stored daily or monthly sketches
    would be combined without rescanning arrivals.
    """
    sketches = distinct_sketches(
        arrivals.where(F.col("origin_country").isNotNull()), ["destination_city"],
        F.month("arrival_date"), "origin_country",
    )
    origins = merge_distinct_sketches(sketches, ["destination_city"], "origins")
    counts = arrivals.groupBy("destination_city").agg(F.count(F.lit(1)).alias("arrivals"))
    return counts.join(origins, "destination_city", "left").select(
        "destination_city", "arrivals", F.coalesce(F.col("origins"), F.lit(0)).cast("bigint").alias("origins")
    )


def approx_daily_port_counts(arrivals: DataFrame) -> DataFrame:
    """Arrivals per port and arrival day.  Ports and days are bounded, so the
    partial counts are exact: never below the truth, with no overcount."""
    return arrivals.where(F.col("arrival_date").isNotNull()).groupBy("destination_city", "arrival_date").agg(
        F.count(F.lit(1)).alias("count")
    )


def approx_top_origins_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return approx_top_origins(Warehouse.from_raw(spark, raw_root).named_arrivals())


def approx_distinct_arrival_ids_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return approx_distinct_arrival_ids(RawInputs(spark, raw_root).arrival_records)


def approx_stay_quantiles_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return approx_stay_quantiles(Warehouse.from_raw(spark, raw_root).named_arrivals())


def approx_distinct_origins_per_port_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return approx_distinct_origins_per_port(Warehouse.from_raw(spark, raw_root).named_arrivals())


def approx_daily_port_counts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return approx_daily_port_counts(Warehouse.from_raw(spark, raw_root).named_arrivals())
