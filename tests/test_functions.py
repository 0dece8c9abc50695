"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from portolan.functions import (
    clean_name,
    code_text,
    decade_label,
    iso_date,
    normalize_text,
    ratio,
    sas_date,
    text_to_float,
    text_to_int,
    to_int,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_text_to_int_truncates_and_rejects(spark):
    df = one_col(spark, ["33.8", "-33.8", "x", None, " 12 ", "", "1,234.5", "..", "-", "99999999999", "+7", ".5"])
    assert values(df, text_to_int("v")) == [33, -33, None, None, 12, None, None, None, None, None, 7, 0]


def test_text_to_float_accepts_only_decimals(spark):
    df = one_col(spark, ["1.5", "n/a", "", "  ", "-0.25", "1e3", "NaN", "Infinity"])
    assert values(df, text_to_float("v")) == [1.5, None, None, None, -0.25, None, None, None]


def test_normalize_and_clean_names(spark):
    df = one_col(spark, [" İzmir ", "curaçao", None, '"  PADDED "', "\ttab "])
    assert values(df, normalize_text("v")) == ["IZMIR", "CURAÇAO", None, '"  PADDED "', "\tTAB"]
    assert values(df, clean_name("v")) == ["IZMIR", "CURAÇAO", None, "  PADDED ", "\tTAB"]


def test_sas_date(spark):
    df = one_col(spark, [20545.0, -1.0, 0.0, None, 20545.9], "double")
    assert values(df, sas_date("v")) == [dt.date(2016, 4, 1), dt.date(1959, 12, 31), None, None, dt.date(2016, 4, 1)]


def test_iso_date_and_decade(spark):
    df = one_col(spark, ["1750-01-01", "1999-12-31", "2000-01-01", None, "2016-02-30", "2016-1-1"])
    assert values(df, iso_date("v")) == [dt.date(1750, 1, 1), dt.date(1999, 12, 31), dt.date(2000, 1, 1), None, None, None]
    assert values(df, decade_label(F.year(iso_date("v")))) == ["1750s", "1990s", "2000s", None, None, None]


def test_code_text_and_to_int(spark):
    df = one_col(spark, [101.0, 101.7, None, float("nan"), -3.0], "double")
    assert values(df, code_text(F.col("v"), numeric=True)) == ["101", "101", None, None, "-3"]
    assert values(df, to_int("v")) == [101, 101, None, None, -3]


def test_ratio_guards_zero(spark):
    df = spark.createDataFrame([(1, 4), (3, 0), (None, 2)], "a int, b int")
    assert values(df, ratio("a", "b")) == [0.25, None, None]
