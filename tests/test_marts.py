"""Stored summaries; expected rows worked out by hand or by brute force."""

import datetime as dt
import random
import statistics

from portolan.plans import marts
from portolan.sources.catalog import ARRIVALS_FACT, COUNTRY_TEMPERATURE_FACT


def arrivals_table(spark, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in ARRIVALS_FACT.columns) for row in rows], ARRIVALS_FACT.schema)


def test_gaps_are_filled_from_the_same_month_of_other_years(spark):
    def reading(year, month, value, country=1):
        return dt.date(year, month, 1), year, f"{year // 10 * 10}s", country, value

    rows = [reading(2000, 1, 1.0), reading(2000, 1, 3.0), reading(2000, 3, 8.0), reading(2003, 1, 5.0), reading(2003, 1, 5.0, 2)]
    facts = spark.createDataFrame([*rows, (None, None, None, 1, 9.0)], COUNTRY_TEMPERATURE_FACT.schema)
    names = spark.createDataFrame([(1, "A"), (2, "B")], "country_id int, country_name string")
    found = {(r.country_name, str(r.month)[:7]): (r.avg_temperature, r.filled) for r in marts.complete_country_temperatures(facts, names).collect()}
    assert len(found) == 37 + 1 and found["B", "2003-01"] == (5.0, False)
    assert found["A", "2000-01"] == (2.0, False)
    assert found["A", "2001-01"] == (3.0, True) and found["A", "2002-01"] == (4.0, True)
    assert found["A", "2002-03"] == (8.0, True)  # only an earlier year has this month
    assert found["A", "2000-02"] == (None, True)


def test_expected_stay_is_the_median_of_the_others(spark):
    rng = random.Random(5)
    day = dt.date(2016, 4, 1)
    rows = []
    for number in range(300):
        stay = rng.choice([None, -3, *range(9)])
        visa = rng.choice(["STUDENT", "PLEASURE", "PLEASURE"]) if number else "LONE"
        stay = 4 if visa == "LONE" else stay
        left = None if stay is None else day + dt.timedelta(stay)
        rows.append(dict(immigration_id=number, visa_type=visa, arrival_date=day, departure_date=left))
    rows.append(dict(immigration_id=-1, visa_type="UNSEEN", arrival_date=day))
    found = {r.immigration_id: r for r in marts.estimate_missing_stays(arrivals_table(spark, [*rows, dict(immigration_id=-2)])).collect()}
    assert len(found) == len(rows)

    stays = {r["immigration_id"]: (r["departure_date"] - day).days for r in rows if r.get("departure_date")}
    for row in rows:
        others = [r for r in rows if r is not row and stays.get(r["immigration_id"], -1) >= 0]
        same = [stays[r["immigration_id"]] for r in others if r["visa_type"] == row["visa_type"]]
        values = same or [stays[r["immigration_id"]] for r in others]
        estimate = found[row["immigration_id"]].estimated_days
        assert statistics.median_low(values) <= estimate <= statistics.median_high(values)
        assert found[row["immigration_id"]].known_days == stays.get(row["immigration_id"])


def test_nothing_to_learn_from_gives_no_estimate(spark):
    day = dt.date(2016, 4, 1)
    alone = arrivals_table(spark, [dict(immigration_id=1, visa_type="STUDENT", arrival_date=day, departure_date=day)])
    assert [tuple(r) for r in marts.estimate_missing_stays(alone).collect()] == [(1, 0, None)]
    assert marts.estimate_missing_stays(alone.limit(0)).count() == 0
