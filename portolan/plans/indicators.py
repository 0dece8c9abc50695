"""Analyses over the three country-by-year indicator facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.dimensions import attach_name
from portolan.plans.warehouse import Warehouse

INDICATORS = (
    ("gdp_per_capita", "gdp_per_capita_rank"),
    ("human_capital_index", "human_capital_rank"),
    ("press_freedom_index", "press_freedom_rank"),
)


def named(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    return attach_name(fact, dimension, "country_id", "country_name")


def indicator_snapshot(gdp: DataFrame, human_capital: DataFrame, press_freedom: DataFrame, dimension: DataFrame,
                       year: int = 2017) -> DataFrame:
    """Largest value of each indicator per country in one year, side by side.

    The three facts are stacked and grouped once (no outer joins); a country
    appears when any of them has a row for the year.
    """
    stacked = None
    for fact, (value, _) in zip((gdp, human_capital, press_freedom), INDICATORS):
        cols = [F.col(value).cast("double").alias(v) if v == value else F.lit(None).cast("double").alias(v)
                for v, _ in INDICATORS]
        part = fact.where(F.col("year") == year).select("country_id", *cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    per_id = stacked.groupBy("country_id").agg(*[F.max(v).alias(v) for v, _ in INDICATORS])
    return named(per_id, dimension).select("country_name", *[v for v, _ in INDICATORS])


def _previous_year(df: DataFrame, value: str, previous: str) -> DataFrame:
    """The same series shifted one year later, for joining to the next year."""
    return df.select("country_name", (F.col("year") + 1).alias("year"), F.col(value).alias(previous))


def gdp_rank_changes(gdp: DataFrame, dimension: DataFrame) -> DataFrame:
    """Year-over-year change of each country's GDP rank (positive moved up)."""
    ranks = named(gdp, dimension).groupBy("country_name", "year").agg(F.min("gdp_per_capita_rank").alias("rank"))
    joined = ranks.join(_previous_year(ranks, "rank", "previous_rank"), ["country_name", "year"], "inner")
    return joined.select(
        "country_name", "year", "rank", "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("change")
    )


def gdp_growth_rates(gdp: DataFrame, dimension: DataFrame) -> DataFrame:
    """Annual growth of GDP per capita; a gap in the series breaks the chain."""
    values = named(gdp, dimension).groupBy("country_name", "year").agg(
        F.max(F.col("gdp_per_capita").cast("double")).alias("_value")
    )
    joined = values.join(_previous_year(values, "_value", "_previous"), ["country_name", "year"], "inner")
    return joined.select("country_name", "year", (F.try_divide("_value", "_previous") - 1).alias("growth"))


def indicator_coverage(gdp: DataFrame, human_capital: DataFrame, press_freedom: DataFrame,
                       dimension: DataFrame) -> DataFrame:
    """Years with values per indicator and country, with the first and last year."""
    stacked = None
    for fact, (value, _) in zip((gdp, human_capital, press_freedom), INDICATORS):
        part = fact.select(F.lit(value).alias("indicator"), "country_id", "year")
        stacked = part if stacked is None else stacked.unionByName(part)
    rows = named(stacked, dimension)
    return rows.groupBy("indicator", "country_name").agg(
        F.count_distinct("year").alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def top_gdp_per_year(gdp: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest GDP per capita rows of every year, by their stored rank."""
    top = gdp.where(F.col("gdp_per_capita_rank").between(1, k))
    return named(top, dimension).select(
        "year", F.col("gdp_per_capita_rank").alias("rank"), "country_name", "gdp_per_capita"
    )


def indicator_rank_volatility(gdp: DataFrame, dimension: DataFrame) -> DataFrame:
    """Best, worst and spread of each country's yearly GDP rank; the best rank of a year counts."""
    yearly = named(gdp, dimension).groupBy("country_name", "year").agg(F.min("gdp_per_capita_rank").alias("rank"))
    return yearly.groupBy("country_name").agg(
        F.count("*").alias("years"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.stddev_samp("rank").alias("rank_stddev"),
    )


def indicator_rank_volatility_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    return indicator_rank_volatility(wh.gdp, wh.dimension)


def indicator_snapshot_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    return indicator_snapshot(wh.gdp, wh.human_capital, wh.press_freedom, wh.dimension)


def gdp_rank_changes_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    return gdp_rank_changes(wh.gdp, wh.dimension)


def gdp_growth_rates_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    return gdp_growth_rates(wh.gdp, wh.dimension)


def indicator_coverage_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    return indicator_coverage(wh.gdp, wh.human_capital, wh.press_freedom, wh.dimension)


def top_gdp_per_year_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    return top_gdp_per_year(wh.gdp, wh.dimension)
