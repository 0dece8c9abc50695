"""Operators against brute-force Python versions on small built inputs."""

import random
import string

import pytest
from pyspark.sql import functions as F

from portolan.operators.cleaning import apply_aliases, decode_codes, first_per_key, prepare_aliases, prepare_codebook
from portolan.operators.dimensions import dense_ids
from portolan.operators.measures import share_of_total, weighted_mean
from portolan.operators.ranking import rank_within, top_per_group
from portolan.operators.reshape import unpivot_long
from portolan.plans.arrivals import trailing_mean
from portolan.plans.audits import suggest_country_aliases


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_dense_ids_small_and_stable(spark):
    first = dense_ids(spark.createDataFrame([("B",), ("D",)], "n string"), "n", "id")
    assert sorted(map(tuple, first.collect())) == [(1, "B"), (2, "D")]
    second = dense_ids(spark.createDataFrame([("A",), ("B",), ("D",)], "n string"), "n", "id")
    assert sorted(map(tuple, second.collect())) == [(1, "A"), (2, "B"), (3, "D")]


def test_dense_ids_many_partitions_match_sorted_order(spark):
    rng = random.Random(7)
    names = {"".join(rng.choices(string.ascii_uppercase + "ÇÉİ ", k=rng.randint(1, 12))) for _ in range(3000)}
    df = spark.createDataFrame([(n,) for n in names], "n string").repartition(13)
    got = sorted((r["n"], r["id"]) for r in dense_ids(df, "n", "id", start=100).collect())
    by_code_point = sorted(names, key=lambda s: s.encode("utf-8"))
    assert got == sorted((n, 101 + i) for i, n in enumerate(by_code_point))


def test_first_per_key_hot_key_nulls_last(spark):
    rows = [(1, None, "z")] * 500 + [(1, 5, "b"), (1, 5, "a"), (2, None, None), (2, None, "x"), (3, 1, None)]
    df = spark.createDataFrame(rows, "k int, a int, b string").repartition(7)
    got = first_per_key(df, ["k"], [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()])
    assert sorted(map(tuple, got.collect())) == [(1, 5, "a"), (2, None, "x"), (3, 1, None)]


def test_decode_codes_keeps_row_count(spark):
    # Made-up code book; a repeated entry must not multiply rows.
    book = spark.createDataFrame(
        [("i94addr", "NY", "NORTH"), ("i94addr", "NY", "NORTH"), ("i94port", "NY", "OTHER")],
        "code_set string, code string, label string",
    )
    df = spark.createDataFrame([("NY",), ("ny",), ("ZZ",), (None,)], "i94addr string")
    out = decode_codes(df, prepare_codebook(book), {"i94addr": F.col("i94addr")})
    assert [r[0] for r in out.collect()] == ["NORTH", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_aliases_do_not_chain(spark):
    aliases = prepare_aliases(spark.createDataFrame([("A", "B"), ("B", "C")], "variant string, canonical string"))
    df = spark.createDataFrame([("A",), ("B",), ("D",), (None,)], "name string")
    assert [r[0] for r in apply_aliases(df, "name", aliases).collect()] == ["B", "C", "D", None]


def test_unpivot_drops_null_cells(spark):
    df = spark.createDataFrame([("a", "1.0", None), ("b", None, None)], "k string, y2010 string, y2011 string")
    out = unpivot_long(df, ["k"], {"y2010": 2010, "y2011": 2011}, "year", "cell")
    assert [tuple(r) for r in out.collect()] == [("a", 2010, "1.0")]


def test_ranks_break_ties_by_key(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 9.0), (3, 5.0)], "id int, v double")
    desc = rank_within(df, [], [F.col("v").desc(), F.col("id").asc()], "r")
    asc = rank_within(df, [], [F.col("v").asc(), F.col("id").asc()], "r")
    assert sorted((r.id, r.r) for r in desc.collect()) == [(1, 2), (2, 1), (3, 3)]
    assert sorted((r.id, r.r) for r in asc.collect()) == [(1, 1), (2, 3), (3, 2)]


def test_top_per_group(spark):
    df = spark.createDataFrame([("x", i) for i in range(10)] + [("y", 1)], "g string, v int")
    got = top_per_group(df, ["g"], [F.col("v").desc()], 3).select("g", "v", "rank")
    assert sorted(map(tuple, got.collect())) == [("x", 7, 3), ("x", 8, 2), ("x", 9, 1), ("y", 1, 1)]


def test_weighted_mean_edges(spark):
    df = spark.createDataFrame(
        [("a", 30, 100), ("a", 40, 300), ("b", 10, 0), ("c", 50, 100_000_000), ("d", None, 5), ("d", 20, None)],
        "g string, v int, w int",
    )
    got = {r.g: r.m for r in df.groupBy("g").agg(weighted_mean(F.col("v"), F.col("w")).alias("m")).collect()}
    assert got == {"a": 37.5, "b": None, "c": 50.0, "d": None}


def test_share_of_total_sums_to_one(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 4)], "k string, n bigint")
    out = share_of_total(df, [], "n", "total", "share").collect()
    assert sum(r.share for r in out) == pytest.approx(1.0)
    assert {r.k: r.share for r in out}["b"] == 0.375


def test_trailing_mean_matches_brute_force(spark):
    rng = random.Random(3)
    years = sorted(rng.sample(range(1900, 2000), 60))
    series = {y: rng.uniform(-5, 5) for y in years}
    df = spark.createDataFrame(list(series.items()), "year int, v double")
    got = {r.year: r.m for r in trailing_mean(df, "year", "v", 10, lambda y, i: y + i, "m").collect()}
    for y in years:
        window = [series[x] for x in years if y - 9 <= x <= y]
        assert got[y] == pytest.approx(sum(window) / len(window))


def test_alias_suggestions_match_all_pairs(spark):
    rng = random.Random(11)
    base = ["".join(rng.choices("ABCDE", k=rng.randint(2, 9))) for _ in range(40)]
    singles = {b[: rng.randint(1, len(b))] + rng.choice(["", "X", "YZ"]) for b in base[:25]}
    shared = set(base) - singles
    rows = [(n, 1) for n in singles] + [(n, 2) for n in shared]
    table = spark.createDataFrame(rows, "country_name string, sources int")
    got = {r.variant: (r.candidate, r.distance) for r in suggest_country_aliases(table, 3).collect()}
    expected = {}
    for v in singles:
        best = min(((levenshtein(v, c), c) for c in shared), default=None)
        if best and best[0] <= 3:
            expected[v] = (best[1], best[0])
    assert got == expected
