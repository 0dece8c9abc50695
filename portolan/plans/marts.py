"""Stored summaries that many readers share: they are built once and need no further joins."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions import days_between, decade_label, ratio
from portolan.operators.dimensions import attach_name
from portolan.plans.warehouse import Warehouse, warehouse_root
from portolan.sources.catalog import write_stored
from portolan.sources.tables import spec

COUNTRY_PROFILES = spec(
    "mart.country_profiles",
    [
        ("country_name", "string"), ("arrivals", "bigint"), ("student_share", "double"), ("business_share", "double"),
        ("mean_stay_days", "double"), ("gdp_per_capita", "double"), ("gdp_year", "int"),
        ("human_capital_index", "double"), ("human_capital_year", "int"), ("press_freedom_index", "double"),
        ("press_freedom_year", "int"), ("temperature_decade", "string"), ("avg_temperature", "double"),
    ],
)
ARRIVAL_SUMMARY = spec(
    "mart.arrival_summary",
    [
        ("level", "string"), ("month", "int"), ("origin_country", "string"), ("residence_city", "string"),
        ("visa_type", "string"), ("arrivals", "bigint"), ("stays", "bigint"), ("mean_stay_days", "double"),
    ],
)
COMPLETE_TEMPERATURES = spec(
    "mart.complete_country_temperatures",
    [
        ("country_name", "string"), ("month", "date"), ("decade", "string"), ("avg_temperature", "double"),
        ("filled", "boolean"),
    ],
    partition_cols=("decade",),
)
BREAKDOWNS = ("month", "origin_country", "residence_city", "visa_type")


def _latest(fact: DataFrame, when: str, value: str, renamed: str) -> DataFrame:
    """Per country, ``value`` at the last ``when`` that has one; the largest if there are several."""
    rows = fact.where(F.col(when).isNotNull()).select("country_id", F.struct(when, F.col(value).cast("double").alias(value)).alias("at"))
    latest = rows.groupBy("country_id").agg(F.max("at").alias("at"))
    return latest.select("country_id", F.col(f"at.{value}").alias(value), F.col(f"at.{when}").alias(renamed))


def country_profiles(
    dimension: DataFrame, arrivals: DataFrame, gdp: DataFrame, human_capital: DataFrame, press_freedom: DataFrame,
    country_temperatures: DataFrame,
) -> DataFrame:
    """One row per country of the dimension: its arrivals, latest indicators and latest decade's temperature.

    What a country lacks is NULL; without arrivals their number is 0.  Each fact is
    reduced to one row per country before the joins.
    """
    visitors = arrivals.groupBy(F.col("origin_country_id").alias("country_id")).agg(
        F.count("*").alias("arrivals"),
        *(
            ratio(F.count_if(F.col("visa_type") == visa.upper()), F.count("*")).alias(f"{visa}_share")
            for visa in ("student", "business")
        ),
        F.avg(days_between("departure_date", "arrival_date")).alias("mean_stay_days"),
    )
    decades = country_temperatures.groupBy("country_id", "decade").agg(
        F.avg(F.col("avg_temperature").cast("double")).alias("avg_temperature")
    )
    parts = (
        visitors,
        _latest(gdp, "year", "gdp_per_capita", "gdp_year"),
        _latest(human_capital, "year", "human_capital_index", "human_capital_year"),
        _latest(press_freedom, "year", "press_freedom_index", "press_freedom_year"),
        _latest(decades, "decade", "avg_temperature", "temperature_decade"),
    )
    joined = functools.reduce(lambda left, right: left.join(right, "country_id", "left"), parts, dimension)
    return joined.fillna(0, "arrivals").select(*COUNTRY_PROFILES.columns)


def arrival_summary(arrivals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Arrivals and mean stays by every subset of month, origin, state and visa type.

    ``level`` names the columns of a breakdown, or is ``total``; the others are NULL in it.
    The fact is counted once, by all four columns; the coarser levels add up these counts.
    """
    stay = days_between("departure_date", "arrival_date")
    finest = arrivals.groupBy(
        F.month("arrival_date").alias("month"), "origin_country_id", "residence_city", "visa_type"
    ).agg(F.count("*").alias("arrivals"), F.count(stay).alias("stays"), F.sum(stay).alias("days"))
    named = attach_name(finest, dimension, "origin_country_id", "origin_country")
    cubed = named.cube(*BREAKDOWNS).agg(
        F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in BREAKDOWNS)).alias("level"),
        *(F.sum(name).alias(name) for name in ("arrivals", "stays", "days")),
    )
    return cubed.select(
        F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"),
        *BREAKDOWNS, "arrivals", "stays", ratio("days", "stays").alias("mean_stay_days"),
    )


def complete_country_temperatures(country_temperatures: DataFrame, dimension: DataFrame) -> DataFrame:
    """One value per country and month, from its first month with a reading to its last.

    A month without readings is ``filled`` by a straight line between the nearest earlier
    and later year in which the same calendar month has readings.  With only one of them
    its value is taken, with neither the month stays NULL.
    """
    month = F.trunc("date", "month").alias("month")
    means = (
        country_temperatures.where(F.col("date").isNotNull())
        .groupBy("country_id", month)
        .agg(F.avg(F.col("avg_temperature").cast("double")).alias("value"))
    )
    span = means.groupBy("country_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select("country_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    year = F.year("month")
    known = F.when(F.col("value").isNotNull(), F.struct(year.alias("year"), "value"))
    # A window holds one calendar month of one country: a row per year.
    by_year = Window.partitionBy("country_id", F.month("month")).orderBy("month")
    around = months.join(means, ["country_id", "month"], "left").select(
        "*",
        F.last(known, ignorenulls=True).over(by_year.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first(known, ignorenulls=True).over(by_year.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    )
    rise = F.col("after.value") - F.col("before.value")
    between = F.col("before.value") + rise * (year - F.col("before.year")) / (F.col("after.year") - F.col("before.year"))
    return attach_name(around, dimension, "country_id", "country_name").select(
        "country_name",
        "month",
        decade_label(year).alias("decade"),
        F.coalesce("value", between, "before.value", "after.value").alias("avg_temperature"),
        F.col("value").isNull().alias("filled"),
    )


def _middles(counts: DataFrame, *group: str) -> DataFrame:
    """The two middle stays per group of counted ``days``, and the number of stays."""
    upto = F.sum("stays").over(Window.partitionBy(*group).orderBy("days"))
    total = F.sum("stays").over(Window.partitionBy(*group))
    ranked = counts.select(*group, "days", upto.alias("upto"), total.alias("total"))
    half = F.expr("total div 2")
    return ranked.groupBy(*group).agg(
        F.max("total").alias("total"),
        F.min(F.when(F.col("upto") >= half, F.col("days"))).alias("low"),
        F.min(F.when(F.col("upto") > half, F.col("days"))).alias("high"),
    )


def _median_of_others(middles: str, known: Column) -> Column:
    """The median of a group without the row's own stay, if it is among them."""
    total, low, high = (F.col(f"{middles}.{name}") for name in ("total", "low", "high"))
    own = F.when(total > 1, F.when(known > low, low).otherwise(high))
    return F.when(known.isNotNull(), own).otherwise(F.when(total % 2 == 0, low).otherwise(high))


def estimate_missing_stays(arrivals: DataFrame) -> DataFrame:
    """For every dated arrival, the stay to expect from its visa type.

    This is the median of the *other* arrivals of that type with a stay of 0 or more days,
    or of all types if there is no other.  Leaving one stay out of a sorted list moves the
    median by one place at most, so two middle values per visa type serve all rows, and
    stays are counted before they are ranked.
    """
    dated = arrivals.where(F.col("arrival_date").isNotNull()).select(
        "immigration_id", "visa_type", days_between("departure_date", "arrival_date").alias("known_days")
    )
    known = F.when(F.col("known_days") >= 0, F.col("known_days"))
    counts = dated.where("known_days >= 0").groupBy("visa_type", F.col("known_days").alias("days")).agg(
        F.count("*").alias("stays")
    )
    of_all = counts.groupBy(F.lit(1).alias("all"), "days").agg(F.sum("stays").alias("stays"))
    by_visa = _middles(counts, "visa_type").select(F.col("visa_type").alias("of"), F.struct("total", "low", "high").alias("same"))
    overall = _middles(of_all, "all").select("all", F.struct("total", "low", "high").alias("any"))
    return (
        dated.withColumn("all", F.lit(1))
        .join(F.broadcast(overall), "all", "left")
        .join(by_visa, F.col("visa_type").eqNullSafe(F.col("of")), "left")
        .select(
            "immigration_id",
            "known_days",
            F.coalesce(_median_of_others("same", known), _median_of_others("any", known)).cast("double").alias("estimated_days"),
        )
    )


# ------------------------------------------------------- runs from raw folders


def build_country_profiles_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    profiles = country_profiles(
        wh.dimension, wh.arrivals, wh.gdp, wh.human_capital, wh.press_freedom, wh.country_temperatures
    )
    return write_stored(profiles, f"{warehouse_root(spark, raw_root)}/marts", COUNTRY_PROFILES)


def build_arrival_summary_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    summary = arrival_summary(wh.arrivals, wh.dimension)
    return write_stored(summary, f"{warehouse_root(spark, raw_root)}/marts", ARRIVAL_SUMMARY)


def complete_country_temperatures_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    series = complete_country_temperatures(wh.country_temperatures, wh.dimension)
    return write_stored(series, f"{warehouse_root(spark, raw_root)}/marts", COMPLETE_TEMPERATURES)


def estimate_missing_stays_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return estimate_missing_stays(Warehouse.from_raw(spark, raw_root).arrivals)
