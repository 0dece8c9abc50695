"""Analyses over the arrivals fact.

Every function takes the arrivals fact with ``origin_country`` attached (see
``Warehouse.named_arrivals``) plus whatever other facts it needs, and returns a
lazy DataFrame.  Each ``*_from_raw(spark, raw_root)`` runs the analysis straight
from a folder of raw inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions import clean_name, days_between, ratio
from portolan.operators.cleaning import apply_aliases
from portolan.operators.dimensions import attach_name
from portolan.operators.measures import mean_with_support, share_of_total
from portolan.operators.ranking import top_k, top_per_group
from portolan.plans.warehouse import FACT_YEAR, Warehouse

MANY_ARRIVALS = 10_000
"""Default support bound: an origin needs more arrivals than this to qualify."""

SNAPSHOT_YEARS = {"human_capital": 2017, "press_freedom": 2017, "gdp": 2016}
"""Indicator years joined to the visa mix (human capital, press freedom, GDP)."""


def _count() -> Column:
    return F.count(F.lit(1)).alias("count")


# ------------------------------------------------------------- top-k counts


def top_origins(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` origins with the most arrivals; ties by name."""
    counts = arrivals.groupBy("origin_country").agg(_count())
    return top_k(counts, [F.col("count").desc(), F.col("origin_country").asc()], k)


def top_residences(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common intended addresses (US states, in ``residence_city``)."""
    counts = arrivals.groupBy("residence_city").agg(_count())
    return top_k(counts, [F.col("count").desc(), F.col("residence_city").asc()], k)


def top_ports_of_entry(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ports of entry (``destination_city``) with the most arrivals."""
    counts = arrivals.groupBy("destination_city").agg(_count())
    return top_k(counts, [F.col("count").desc(), F.col("destination_city").asc()], k)


def top_occupations(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent stated occupations; long values are kept whole."""
    counts = arrivals.where(F.col("job").isNotNull()).groupBy("job").agg(_count())
    return top_k(counts, [F.col("count").desc(), F.col("job").asc()], k)


def port_to_state_flows(arrivals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (entry port, intended state) pairs."""
    counts = arrivals.groupBy("destination_city", "residence_city").agg(_count())
    return top_k(
        counts,
        [F.col("count").desc(), F.col("destination_city").asc(), F.col("residence_city").asc()],
        k,
    )


def visa_type_counts(arrivals: DataFrame) -> DataFrame:
    """Arrivals per visa type, largest first (``UNKNOWN`` included)."""
    return arrivals.groupBy("visa_type").agg(_count()).orderBy(F.col("count").desc(), "visa_type")


# ----------------------------------------------------------------- stays


def longest_stays(arrivals: DataFrame, min_count: int = MANY_ARRIVALS, k: int = 10) -> DataFrame:
    """The ``k`` origins with the longest mean stay among origins with more than
    ``min_count`` stays that have both dates (negative stays count)."""
    days = days_between(F.col("departure_date"), F.col("arrival_date"))
    means = mean_with_support(arrivals, ["origin_country"], days, "average_days_stayed", "count", min_count)
    return top_k(means, [F.col("average_days_stayed").desc(), F.col("origin_country").asc()], k).select(
        "origin_country", F.col("average_days_stayed").cast("double"), "count"
    )


STAY_BANDS = [(None, -1, "<0"), (0, 0, "0"), (1, 7, "1-7"), (8, 30, "8-30"), (31, 90, "31-90"),
              (91, 180, "91-180"), (181, 365, "181-365")]
"""Stay-length bands in days (inclusive bounds); longer stays are '>365'."""


def stay_band(days: Column) -> Column:
    band = F.when(days.isNull(), F.lit("unknown"))
    for low, high, label in STAY_BANDS:
        cond = days <= high if low is None else days.between(low, high)
        band = band.when(cond, F.lit(label))
    return band.otherwise(F.lit(">365"))


def stay_length_histogram(arrivals: DataFrame) -> DataFrame:
    """Arrivals per visa type and stay-length band ('unknown' without both dates)."""
    days = days_between(F.col("departure_date"), F.col("arrival_date"))
    return arrivals.groupBy("visa_type", stay_band(days).alias("band")).agg(_count())


def missing_departure_rates(arrivals: DataFrame) -> DataFrame:
    """Per origin: arrivals, how many have no departure date, and the rate."""
    out = arrivals.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(F.col("departure_date").isNull(), 1)).alias("missing"),
    )
    return out.withColumn("missing_rate", ratio("missing", "arrivals"))


def negative_stay_audit(arrivals: DataFrame) -> DataFrame:
    """Arrivals whose departure date precedes their arrival date."""
    days = days_between(F.col("departure_date"), F.col("arrival_date"))
    return arrivals.where(F.col("departure_date") < F.col("arrival_date")).select(
        "immigration_id", "origin_country", "arrival_date", "departure_date", days.alias("days")
    )


# ------------------------------------------------------------ mixes/shares


def transport_mode_shares(arrivals: DataFrame) -> DataFrame:
    """Arrivals per transportation type and their share of all arrivals."""
    counts = arrivals.groupBy("transportation_type").agg(_count())
    return share_of_total(counts, [], "count", "_total", "share").drop("_total")


def gender_mix_by_origin(arrivals: DataFrame) -> DataFrame:
    """Arrivals per origin and recorded gender (NULL is its own group), with the
    share of the origin's arrivals."""
    counts = arrivals.groupBy("origin_country", "gender").agg(_count())
    return share_of_total(counts, ["origin_country"], "count", "_total", "share").drop("_total")


AGE_BAND_WIDTH = 10
OLDEST_BAND = 80
MAX_PLAUSIBLE_AGE = 110


def age_band(age: Column) -> Column:
    """'0-9' .. '70-79', '80+'; 'unknown' for NULL or implausible ages."""
    low = (F.floor(age / AGE_BAND_WIDTH) * AGE_BAND_WIDTH).cast("int")
    return (
        F.when(age.isNull() | (age < 0) | (age > MAX_PLAUSIBLE_AGE), F.lit("unknown"))
        .when(age >= OLDEST_BAND, F.lit(f"{OLDEST_BAND}+"))
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + AGE_BAND_WIDTH - 1).cast("string")))
    )


def age_profile_by_visa(arrivals: DataFrame, year: int = FACT_YEAR) -> DataFrame:
    """Arrivals per visa type and ten-year age band (age = ``year`` - birth year)."""
    age = F.lit(year) - F.col("birth_year")
    return arrivals.groupBy("visa_type", age_band(age).alias("band")).agg(_count())


def citizenship_residence_mismatch(arrivals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per origin, the share of arrivals whose (cleaned, aliased) citizenship
    country differs from the residence country."""
    cleaned = apply_aliases(arrivals.withColumn("_citizenship", clean_name("origin_city")), "_citizenship", aliases)
    out = cleaned.groupBy("origin_country").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(~F.col("_citizenship").eqNullSafe(F.col("origin_country")), 1)).alias("mismatched"),
    )
    return out.withColumn("mismatch_rate", ratio("mismatched", "arrivals"))


def distinct_origins_per_port(arrivals: DataFrame) -> DataFrame:
    """Per port of entry: distinct origin countries and arrivals."""
    return arrivals.groupBy("destination_city").agg(
        F.count_distinct("origin_country").alias("origins"), F.count(F.lit(1)).alias("arrivals")
    )


# ------------------------------------------------------------------- time


def arrivals_by_month_and_origin(arrivals: DataFrame) -> DataFrame:
    """Arrivals per origin and calendar month of arrival (NULL month for no date)."""
    return arrivals.groupBy("origin_country", F.month("arrival_date").alias("month")).agg(_count())


def top_origins_per_month(arrivals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` origins with the most arrivals in each arrival month."""
    counts = (
        arrivals.where(F.col("arrival_date").isNotNull())
        .groupBy(F.month("arrival_date").alias("month"), "origin_country")
        .agg(_count())
    )
    ranked = top_per_group(counts, ["month"], [F.col("count").desc(), F.col("origin_country").asc()], k)
    return ranked.select("month", F.col("rank").cast("int"), "origin_country", "count")


def trailing_mean(
    series: DataFrame, key: str, value: str, width: int, step: Column, out: str
) -> DataFrame:
    """Mean of ``value`` over each key and the ``width - 1`` keys before it that exist.

    Each row is copied forward to the ``width`` keys it contributes to and the
    copies are summed per target key: a distributed range aggregation, with no
    single-task window over the whole series.  ``step(key, i)`` gives the key
    ``i`` positions later.
    """
    offsets = F.sequence(F.lit(0), F.lit(width - 1))
    spread = series.select(
        F.col(key).alias("_source"), F.col(value).alias("_v"), F.explode(offsets).alias("_i")
    ).select(step(F.col("_source"), F.col("_i")).alias(key), "_v")
    sums = spread.groupBy(key).agg(F.sum("_v").alias("_sum"), F.count("_v").alias("_n"))
    return series.join(sums, key, "inner").withColumn(out, F.col("_sum") / F.col("_n")).drop("_sum", "_n")


def daily_arrivals_moving_average(arrivals: DataFrame, window_days: int = 7) -> DataFrame:
    """Arrivals per calendar day (days without arrivals count 0) with a trailing
    ``window_days`` mean over the days inside the observed range."""
    dated = arrivals.where(F.col("arrival_date").isNotNull())
    daily = dated.groupBy("arrival_date").agg(_count())
    bounds = dated.agg(F.min("arrival_date").alias("_lo"), F.max("arrival_date").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("arrival_date"))
    full = calendar.join(daily, "arrival_date", "left").select(
        "arrival_date", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
    return trailing_mean(
        full, "arrival_date", "count", window_days, lambda d, i: F.date_add(d, i), "avg_7d"
    ).select("arrival_date", "count", F.col("avg_7d").cast("double"))


# ---------------------------------------------------------- with indicators


def indicator_snapshot_names(fact: DataFrame, dimension: DataFrame, year: int, rank_col: str) -> DataFrame:
    """One indicator fact at one year: ``origin_country`` and the rank column."""
    sliced = fact.where(F.col("year") == year).select("country_id", rank_col)
    return attach_name(sliced, dimension, "country_id", "origin_country")


def visa_mix_with_ranks(
    arrivals: DataFrame,
    human_capital: DataFrame,
    press_freedom: DataFrame,
    gdp: DataFrame,
    dimension: DataFrame,
    min_total: int = MANY_ARRIVALS,
    years: dict[str, int] = SNAPSHOT_YEARS,
) -> DataFrame:
    """Per origin with more than ``min_total`` arrivals: each visa type's count and
    share, with the origin's human capital, press freedom and GDP ranks.

    Ranks come from fixed-year snapshots joined by name (inner): an origin
    missing from any snapshot is dropped, and a country with two rows in one
    snapshot yields a row per combination.
    """
    counts = arrivals.groupBy("origin_country", "visa_type").agg(_count())
    mix = share_of_total(counts, ["origin_country"], "count", "total_count", "visa_type_weight")
    mix = mix.where(F.col("total_count") > min_total)
    hc = indicator_snapshot_names(human_capital, dimension, years["human_capital"], "human_capital_rank")
    pf = indicator_snapshot_names(press_freedom, dimension, years["press_freedom"], "press_freedom_rank")
    gd = indicator_snapshot_names(gdp, dimension, years["gdp"], "gdp_per_capita_rank")
    return (
        mix.join(hc, "origin_country")
        .join(pf, "origin_country")
        .join(gd, "origin_country")
        .select(
            "origin_country",
            "visa_type",
            "count",
            F.col("total_count").cast("bigint"),
            "visa_type_weight",
            "human_capital_rank",
            "press_freedom_rank",
            "gdp_per_capita_rank",
        )
    )


def top_visa_share_origins(visa_mix: DataFrame, visa_type: str, k: int = 10) -> DataFrame:
    """The ``k`` origins with the largest share of one visa type.  The filter runs
    after shares are computed, so totals count every visa type."""
    rows = visa_mix.where(F.col("visa_type") == F.lit(visa_type))
    order = [F.col("visa_type_weight").desc(), F.col("origin_country").asc(), F.col("human_capital_rank").asc(),
             F.col("press_freedom_rank").asc(), F.col("gdp_per_capita_rank").asc()]
    return top_k(rows, order, k)


def top_student_origins(visa_mix: DataFrame, k: int = 10) -> DataFrame:
    return top_visa_share_origins(visa_mix, "STUDENT", k)


def top_business_origins(visa_mix: DataFrame, k: int = 10) -> DataFrame:
    return top_visa_share_origins(visa_mix, "BUSINESS", k)


def press_freedom_student_correlation(visa_mix: DataFrame) -> DataFrame:
    """Pearson correlation of the student share with the press freedom rank (and
    with the GDP rank) across origins; NULL with under two pairs or no variance."""
    rows = visa_mix.where(F.col("visa_type") == F.lit("STUDENT"))

    def corr(x: str, y: str) -> Column:
        return F.when(
            (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0),
            F.corr(F.col(x).cast("double"), F.col(y).cast("double")),
        )

    return rows.agg(
        F.count(F.lit(1)).alias("pairs"),
        corr("visa_type_weight", "press_freedom_rank").alias("correlation"),
        corr("visa_type_weight", "gdp_per_capita_rank").alias("gdp_correlation"),
    )


def origins_missing_indicators(
    arrivals: DataFrame,
    human_capital: DataFrame,
    press_freedom: DataFrame,
    gdp: DataFrame,
    dimension: DataFrame,
    years: dict[str, int] = SNAPSHOT_YEARS,
) -> DataFrame:
    """Origins the visa mix loses: arrivals and which indicator snapshots hold them."""
    counts = arrivals.groupBy("origin_country").agg(F.count(F.lit(1)).alias("arrivals"))

    def present(fact: DataFrame, year: int, flag: str) -> DataFrame:
        names = indicator_snapshot_names(fact.withColumn("_one", F.lit(1)), dimension, year, "_one")
        return names.select("origin_country").distinct().withColumn(flag, F.lit(True))

    out = counts
    for fact, year, flag in (
        (human_capital, years["human_capital"], "has_human_capital"),
        (press_freedom, years["press_freedom"], "has_press_freedom"),
        (gdp, years["gdp"], "has_gdp"),
    ):
        out = out.join(present(fact, year, flag), "origin_country", "left").withColumn(
            flag, F.coalesce(F.col(flag), F.lit(False))
        )
    return out.where(~(F.col("has_human_capital") & F.col("has_press_freedom") & F.col("has_gdp")))


def arrivals_per_capita_by_state(arrivals: DataFrame, cities: DataFrame) -> DataFrame:
    """Arrivals intending to stay in a state per 100,000 people of its listed cities."""
    per_state = arrivals.groupBy(F.col("residence_city").alias("state")).agg(F.count(F.lit(1)).alias("arrivals"))
    population = (
        cities.where(F.col("total_population").isNotNull())
        .select("state", "city", "total_population")
        .distinct()
        .groupBy("state")
        .agg(F.sum(F.col("total_population").cast("bigint")).alias("city_population"))
    )
    joined = per_state.join(population, "state", "inner")
    return joined.withColumn(
        "per_100k", F.try_divide(F.col("arrivals").cast("double") * 100000, F.col("city_population").cast("double"))
    )


# ----------------------------------------------------------- from raw folders


def _named(spark: SparkSession, raw_root: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse.from_raw(spark, raw_root)
    return wh, wh.named_arrivals()


def _visa_mix(wh: Warehouse, arrivals: DataFrame) -> DataFrame:
    return visa_mix_with_ranks(arrivals, wh.human_capital, wh.press_freedom, wh.gdp, wh.dimension)


def top_origins_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return top_origins(_named(spark, raw_root)[1])


def top_residences_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return top_residences(_named(spark, raw_root)[1])


def top_ports_of_entry_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return top_ports_of_entry(_named(spark, raw_root)[1])


def top_occupations_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return top_occupations(_named(spark, raw_root)[1])


def port_to_state_flows_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return port_to_state_flows(_named(spark, raw_root)[1])


def visa_type_counts_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return visa_type_counts(_named(spark, raw_root)[1])


def longest_stays_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return longest_stays(_named(spark, raw_root)[1])


def stay_length_histogram_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return stay_length_histogram(_named(spark, raw_root)[1])


def missing_departure_rates_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return missing_departure_rates(_named(spark, raw_root)[1])


def negative_stay_audit_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return negative_stay_audit(_named(spark, raw_root)[1])


def transport_mode_shares_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return transport_mode_shares(_named(spark, raw_root)[1])


def gender_mix_by_origin_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return gender_mix_by_origin(_named(spark, raw_root)[1])


def age_profile_by_visa_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return age_profile_by_visa(_named(spark, raw_root)[1])


def citizenship_residence_mismatch_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh, arrivals = _named(spark, raw_root)
    return citizenship_residence_mismatch(arrivals, wh.aliases)


def distinct_origins_per_port_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return distinct_origins_per_port(_named(spark, raw_root)[1])


def arrivals_by_month_and_origin_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return arrivals_by_month_and_origin(_named(spark, raw_root)[1])


def top_origins_per_month_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return top_origins_per_month(_named(spark, raw_root)[1])


def daily_arrivals_moving_average_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return daily_arrivals_moving_average(_named(spark, raw_root)[1])


def visa_mix_with_ranks_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh, arrivals = _named(spark, raw_root)
    return _visa_mix(wh, arrivals)


def visitors_present_by_state(arrivals: DataFrame, year: int = FACT_YEAR) -> DataFrame:
    """Visitors in each state on each day of ``year``, both end days of a stay included.

    Arrivals without both dates, or that depart before they arrive, are ignored.  A stay
    adds one on its first day and takes one off after its last; running totals of these
    changes give the counts, so no stay is spread over its days.
    """
    first, last = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))
    stays = arrivals.where(F.col("departure_date") >= F.col("arrival_date")).select(
        F.col("residence_city").alias("state"),
        F.greatest("arrival_date", first).alias("start"),
        F.least("departure_date", last).alias("end"),
    ).where(F.col("start") <= F.col("end"))
    steps = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("step")),
    )
    changes = stays.select("state", F.inline(steps)).groupBy("state", "day").agg(F.sum("step").alias("change"))
    by_day = Window.partitionBy("state").orderBy("day")  # a row for each day of the year at most
    totals = changes.select(
        "state", "day",
        F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("visitors"),
        F.lead("day").over(by_day).alias("next"),
    ).where(F.col("visitors") > 0)
    days = F.explode(F.sequence(F.col("day"), F.date_sub("next", 1)))
    return totals.select("state", days.alias("day"), "visitors")


def arrivals_by_visa_and_month(arrivals: DataFrame) -> DataFrame:
    """Arrivals per visa type and calendar month of arrival (NULL without a date)."""
    return arrivals.groupBy("visa_type", F.month("arrival_date").alias("month")).count()


def port_seasonality(arrivals: DataFrame) -> DataFrame:
    """Each port's dated arrivals per calendar month, and their share of the port's total."""
    dated = arrivals.where(F.col("arrival_date").isNotNull())
    counts = dated.groupBy("destination_city", F.month("arrival_date").alias("month")).count()
    return share_of_total(counts, ["destination_city"], "count", "_total", "share").drop("_total")


def visitors_present_by_state_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return visitors_present_by_state(Warehouse.from_raw(spark, raw_root).arrivals)


def arrivals_by_visa_and_month_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return arrivals_by_visa_and_month(Warehouse.from_raw(spark, raw_root).arrivals)


def port_seasonality_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return port_seasonality(Warehouse.from_raw(spark, raw_root).arrivals)


def top_student_origins_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh, arrivals = _named(spark, raw_root)
    return top_student_origins(_visa_mix(wh, arrivals))


def top_business_origins_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh, arrivals = _named(spark, raw_root)
    return top_business_origins(_visa_mix(wh, arrivals))


def press_freedom_student_correlation_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh, arrivals = _named(spark, raw_root)
    return press_freedom_student_correlation(_visa_mix(wh, arrivals))


def origins_missing_indicators_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh, arrivals = _named(spark, raw_root)
    return origins_missing_indicators(arrivals, wh.human_capital, wh.press_freedom, wh.gdp, wh.dimension)


def arrivals_per_capita_by_state_from_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    wh, arrivals = _named(spark, raw_root)
    return arrivals_per_capita_by_state(arrivals, wh.cities)
