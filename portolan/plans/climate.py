"""Analyses over the global and per-country temperature facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions import decade_label, iso_date, text_to_float
from portolan.operators.dimensions import attach_name
from portolan.operators.ranking import top_k, top_per_group
from portolan.plans.arrivals import trailing_mean
from portolan.plans.warehouse import RawInputs, Warehouse

BASELINE_YEARS = (1951, 1980)
CLIMATOLOGY_YEARS = (1961, 1990)
TREND_START_YEAR = 1900


def named_readings(country_temperatures: DataFrame, dimension: DataFrame) -> DataFrame:
    """Country readings with ``country_name`` from the dimension."""
    return attach_name(country_temperatures, dimension, "country_id", "country_name")


def temperature_by_decade(global_temperatures: DataFrame, k: int = 100) -> DataFrame:
    """Global mean land temperature per decade, newest first (a NULL decade is its own row)."""
    means = global_temperatures.groupBy("decade").agg(
        F.avg(F.col("land_avg_temperature").cast("double")).alias("land_avg_temperature")
    )
    return top_k(means, [F.col("decade").desc()], k)


def decade_means(readings: DataFrame) -> DataFrame:
    """Mean reading and reading count per (decade, country_name); repeats count."""
    return readings.groupBy("decade", "country_name").agg(
        F.avg(F.col("avg_temperature").cast("double")).alias("avg_temperature"),
        F.count("avg_temperature").alias("readings"),
    )


def coldest_country_decades(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coldest (decade, country) pairs over all decades."""
    order = [F.col("avg_temperature").asc(), F.col("decade").asc(), F.col("country_name").asc()]
    return top_k(decade_means(readings), order, k).select("decade", "country_name", "avg_temperature")


def coldest_country_per_decade(readings: DataFrame) -> DataFrame:
    """The coldest country of every decade (ties by name)."""
    firsts = top_per_group(
        decade_means(readings), ["decade"], [F.col("avg_temperature").asc(), F.col("country_name").asc()], 1
    )
    return firsts.select("decade", "country_name", "avg_temperature")


def warmest_decade_per_country(readings: DataFrame) -> DataFrame:
    """Each country's warmest decade (ties to the earlier decade) and its reading count."""
    firsts = top_per_group(
        decade_means(readings), ["country_name"], [F.col("avg_temperature").desc(), F.col("decade").asc()], 1
    )
    return firsts.select("country_name", "decade", "avg_temperature", "readings")


def country_temperature_trend(readings: DataFrame, country: str = "GREENLAND", k: int = 100) -> DataFrame:
    """Mean reading per decade of one country, newest decade first."""
    means = decade_means(readings.where(F.col("country_name") == F.lit(country)))
    return top_k(means, [F.col("decade").desc()], k).select("decade", "country_name", "avg_temperature")


def yearly_means(readings: DataFrame) -> DataFrame:
    """Mean reading per (country_name, year)."""
    return readings.groupBy("country_name", "year").agg(
        F.avg(F.col("avg_temperature").cast("double")).alias("yearly_mean")
    )


def country_temperature_anomalies(readings: DataFrame, baseline_years: tuple[int, int] = BASELINE_YEARS) -> DataFrame:
    """Yearly mean of each country against its own mean over the baseline years."""
    lo, hi = baseline_years
    baseline = (
        readings.where(F.col("year").between(lo, hi))
        .groupBy("country_name")
        .agg(F.avg(F.col("avg_temperature").cast("double")).alias("baseline"))
    )
    return (
        yearly_means(readings)
        .join(baseline, "country_name", "inner")
        .select("country_name", "year", "yearly_mean", "baseline",
                (F.col("yearly_mean") - F.col("baseline")).alias("anomaly"))
    )


def country_warming_rates(readings: DataFrame, start_year: int = TREND_START_YEAR) -> DataFrame:
    """Least-squares warming rate (degrees per decade) of yearly means since ``start_year``."""
    yearly = yearly_means(readings.where(F.col("year") >= start_year))
    rates = yearly.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("years"),
        (F.regr_slope(F.col("yearly_mean"), F.col("year").cast("double")) * 10).alias("slope_per_decade"),
    )
    return rates.where(F.col("years") >= 2)


def monthly_climatology(readings: DataFrame, years: tuple[int, int] = CLIMATOLOGY_YEARS) -> DataFrame:
    """Mean reading per country and calendar month over a reference period."""
    lo, hi = years
    return (
        readings.where(F.col("year").between(lo, hi))
        .groupBy("country_name", F.month("date").alias("month"))
        .agg(
            F.avg(F.col("avg_temperature").cast("double")).alias("mean_temperature"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def record_warm_years(readings: DataFrame) -> DataFrame:
    """Years whose yearly mean beats every earlier year of the same country.

    The window runs per country over its yearly means only (one row per year),
    so a task never holds more than one country's history of years.
    """
    yearly = yearly_means(readings).where(F.col("year").isNotNull())
    earlier = Window.partitionBy("country_name").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    marked = yearly.withColumn("_best_before", F.max("yearly_mean").over(earlier))
    return marked.where(F.col("_best_before").isNull() | (F.col("yearly_mean") > F.col("_best_before"))).select(
        "country_name", "year", "yearly_mean"
    )


def global_annual_moving_average(global_temperatures: DataFrame, window_years: int = 10) -> DataFrame:
    """Global yearly mean land temperature with a trailing mean over the present
    years among the last ``window_years``."""
    yearly = (
        global_temperatures.where(F.col("year").isNotNull() & F.col("land_avg_temperature").isNotNull())
        .groupBy("year")
        .agg(F.avg(F.col("land_avg_temperature").cast("double")).alias("yearly_mean"))
    )
    return trailing_mean(yearly, "year", "yearly_mean", window_years, lambda y, i: y + i, "avg_10y").select(
        F.col("year").cast("int"), "yearly_mean", "avg_10y"
    )


def temperature_uncertainty_by_decade(land: DataFrame) -> DataFrame:
    """Mean uncertainty of the global land series per decade, from the raw rows."""
    date = iso_date("dt")
    rows = land.select(
        decade_label(F.year(date)).alias("decade"),
        text_to_float("LandAverageTemperatureUncertainty").alias("_u"),
    ).where(F.col("decade").isNotNull())
    return rows.groupBy("decade").agg(
        F.count("_u").alias("readings"), F.avg(F.col("_u").cast("double")).alias("mean_uncertainty")
    )


def _readings(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    return named_readings(wh.country_temperatures, wh.dimension)


def _global(spark: SparkSession, raw_root: str) -> DataFrame:
    return Warehouse.from_raw(spark, raw_root).global_temperatures


def temperature_by_decade_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return temperature_by_decade(_global(spark, raw_root))


def coldest_country_decades_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return coldest_country_decades(_readings(spark, raw_root))


def coldest_country_per_decade_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return coldest_country_per_decade(_readings(spark, raw_root))


def warmest_decade_per_country_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return warmest_decade_per_country(_readings(spark, raw_root))


def country_temperature_trend_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return country_temperature_trend(_readings(spark, raw_root))


def country_temperature_anomalies_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return country_temperature_anomalies(_readings(spark, raw_root))


def country_warming_rates_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return country_warming_rates(_readings(spark, raw_root))


def monthly_climatology_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return monthly_climatology(_readings(spark, raw_root))


def record_warm_years_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return record_warm_years(_readings(spark, raw_root))


def global_annual_moving_average_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return global_annual_moving_average(_global(spark, raw_root))


def temperature_uncertainty_by_decade_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return temperature_uncertainty_by_decade(RawInputs(spark, raw_root).land_temperatures)
