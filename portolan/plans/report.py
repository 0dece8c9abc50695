"""The published analyses, run over the stored warehouse and saved as tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans import arrivals, cities, climate
from portolan.plans.warehouse import StoredWarehouse, build_warehouse, warehouse_root
from portolan.sources.catalog import RawInputs


def published_analyses(wh: StoredWarehouse) -> dict[str, Callable[[], DataFrame]]:
    """The twelve published questions (plus the visa mix they share), by name."""
    named = wh.named_arrivals()
    mix = arrivals.visa_mix_with_ranks(named, wh.human_capital, wh.press_freedom, wh.gdp, wh.dimension)
    readings = climate.named_readings(wh.country_temperatures, wh.dimension)
    return {
        "visa_mix_with_ranks": lambda: mix,
        "top_origins": lambda: arrivals.top_origins(named),
        "longest_stays": lambda: arrivals.longest_stays(named),
        "visa_type_counts": lambda: arrivals.visa_type_counts(named),
        "top_residences": lambda: arrivals.top_residences(named),
        "top_student_origins": lambda: arrivals.top_student_origins(mix),
        "top_business_origins": lambda: arrivals.top_business_origins(mix),
        "foreign_born_density": lambda: cities.foreign_born_density(wh.cities),
        "veteran_density": lambda: cities.veteran_density(wh.cities),
        "youngest_states": lambda: cities.youngest_states(wh.cities),
        "temperature_by_decade": lambda: climate.temperature_by_decade(wh.global_temperatures),
        "coldest_country_decades": lambda: climate.coldest_country_decades(readings),
        "country_temperature_trend": lambda: climate.country_temperature_trend(readings),
    }


def run_analysis_report(spark: SparkSession, warehouse: str, out_root: str) -> DataFrame:
    """Run every published analysis over a stored warehouse and save each result
    as Parquet under ``out_root/<analysis>``.  Returns ``analysis``, ``rows``, ``path``."""
    wh = StoredWarehouse(spark, warehouse)
    summary = None
    for name, build in published_analyses(wh).items():
        path = f"{out_root.rstrip('/')}/{name}"
        build().write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("analysis"), "rows", F.lit(path).alias("path")
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def run_analysis_report_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    """Refresh the warehouse of a raw folder, then run and save the report beside it."""
    root = warehouse_root(spark, raw_root)
    build_warehouse(RawInputs(spark, raw_root), root)
    return run_analysis_report(spark, root, f"{root}/reports")
