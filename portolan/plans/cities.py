"""Analyses over the city demographics fact.

City-level figures repeat on each census-group row of a city, so most analyses
first reduce the rows to the distinct figures they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions import ratio
from portolan.operators.measures import weighted_mean
from portolan.operators.ranking import top_k, top_per_group
from portolan.plans.warehouse import Warehouse

LARGE_CITY = 500_000
"""Default population a city must exceed to count as large."""


def population_density(cities: DataFrame, part_col: str, out_col: str, min_population: int = LARGE_CITY,
                       k: int = 10) -> DataFrame:
    """The ``k`` large cities with the highest ``part_col`` share of population.

    Repeated group rows of a city collapse to one; a city with disagreeing
    figures keeps one row per distinct figure set.
    """
    rows = cities.where(F.col(part_col).isNotNull() & (F.col("total_population") > min_population))
    reduced = rows.select(
        "state", "city", part_col, "total_population", ratio(part_col, "total_population").alias(out_col)
    ).distinct()
    return top_k(reduced, [F.col(out_col).desc(), F.col("state").asc(), F.col("city").asc()], k)


def foreign_born_density(cities: DataFrame, min_population: int = LARGE_CITY, k: int = 10) -> DataFrame:
    return population_density(cities, "foreign_born_population", "foreign_born_density", min_population, k)


def veteran_density(cities: DataFrame, min_population: int = LARGE_CITY, k: int = 10) -> DataFrame:
    return population_density(cities, "veteran_population", "veteran_density", min_population, k)


def youngest_states(cities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the lowest population-weighted mean of city median
    ages (NULL means first, ties by state)."""
    reduced = (
        cities.where(F.col("median_age").isNotNull())
        .select("state", "city", "median_age", "total_population")
        .distinct()
    )
    means = reduced.groupBy("state").agg(
        weighted_mean(F.col("median_age"), F.col("total_population")).alias("average_age")
    )
    return top_k(means, [F.col("average_age").asc_nulls_first(), F.col("state").asc()], k)


def city_race_shares(cities: DataFrame) -> DataFrame:
    """Each census group's share of its city's population (identical rows collapse first)."""
    rows = cities.distinct().where(F.col("count").isNotNull() & F.col("total_population").isNotNull())
    return rows.select("state", "city", "race", "count", ratio("count", "total_population").alias("share"))


def state_population_totals(cities: DataFrame) -> DataFrame:
    """Listed cities and their total population per state."""
    reduced = cities.where(F.col("total_population").isNotNull()).select("state", "city", "total_population").distinct()
    return reduced.groupBy("state").agg(
        F.count_distinct("city").alias("cities"),
        F.sum(F.col("total_population").cast("bigint")).alias("population"),
    )


def largest_cities_per_state(cities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most populous listed cities of each state."""
    sizes = (
        cities.where(F.col("total_population").isNotNull())
        .groupBy("state", "city")
        .agg(F.max("total_population").alias("total_population"))
    )
    ranked = top_per_group(sizes, ["state"], [F.col("total_population").desc(), F.col("city").asc()], k)
    return ranked.select("state", F.col("rank").cast("int"), "city", "total_population")


def household_size_by_state(cities: DataFrame) -> DataFrame:
    """Population-weighted mean household size per state."""
    reduced = (
        cities.where(F.col("average_household_size").isNotNull() & F.col("total_population").isNotNull())
        .select("state", "city", "average_household_size", "total_population")
        .distinct()
    )
    return reduced.groupBy("state").agg(
        weighted_mean(F.col("average_household_size"), F.col("total_population")).alias("mean_household_size")
    )


def city_gender_ratio(cities: DataFrame) -> DataFrame:
    """Men per hundred women in each listed city."""
    reduced = (
        cities.where(F.col("male_population").isNotNull() & F.col("female_population").isNotNull())
        .select("state", "city", "male_population", "female_population")
        .distinct()
    )
    return reduced.withColumn(
        "males_per_100_females",
        F.try_divide(F.col("male_population").cast("double") * 100, F.col("female_population").cast("double")),
    )


def _cities(spark: SparkSession, raw_root: str) -> DataFrame:
    return Warehouse.from_raw(spark, raw_root).cities


def city_age_vs_foreign_born(cities: DataFrame, min_population: int = LARGE_CITY) -> DataFrame:
    """Correlation of median age with foreign-born share over large cities, in one row.

    Each distinct set of figures of a city counts once.  NULL where nothing varies.
    """
    columns = ["state", "city", "median_age", "foreign_born_population", "total_population"]
    known = F.col("median_age").isNotNull() & F.col("foreign_born_population").isNotNull()
    large = cities.where((F.col("total_population") > min_population) & known).select(*columns).distinct()
    age = F.col("median_age").cast("double")
    share = F.col("foreign_born_population") / F.col("total_population").cast("double")
    varies = (F.min(age) < F.max(age)) & (F.min(share) < F.max(share))
    return large.agg(F.count("*").alias("cities"), F.when(varies, F.corr(age, share)).alias("correlation"))


def city_age_vs_foreign_born_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return city_age_vs_foreign_born(_cities(spark, raw_root))


def foreign_born_density_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return foreign_born_density(_cities(spark, raw_root))


def veteran_density_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return veteran_density(_cities(spark, raw_root))


def youngest_states_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return youngest_states(_cities(spark, raw_root))


def city_race_shares_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return city_race_shares(_cities(spark, raw_root))


def state_population_totals_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return state_population_totals(_cities(spark, raw_root))


def largest_cities_per_state_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return largest_cities_per_state(_cities(spark, raw_root))


def household_size_by_state_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return household_size_by_state(_cities(spark, raw_root))


def city_gender_ratio_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return city_gender_ratio(_cities(spark, raw_root))
