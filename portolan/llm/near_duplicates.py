"""Near-duplicate texts by min-max hashing, confirmed on whole shingle sets."""

from __future__ import annotations

import functools
import math
import operator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.components import connected_components
from portolan.llm.shingles import MULTIPLIER, min_max_sketches, mix, shingle_set, shingle_sets
from portolan.session import broadcast_if_small, materialize, store

PERMUTATIONS = 96
MISSED = 1e-6
"""Accepted chance that two texts just at the threshold share no band."""
SMALL_GROUP = 32
"""Texts around one hub that are compared with each other by their signatures."""
MAX_BROADCAST_IDS = 1_000_000
"""Ids, at about 50 bytes each, that are broadcast to pick texts; beyond it the join shuffles."""
TOGETHER = 1 << 20
"""Characters of text that are sketched together."""


def band_rows(percent: int, permutations: int = PERMUTATIONS) -> int:
    """The longest band, in signature values, that still finds pairs at the threshold."""
    share = percent / 100
    fits = [r for r in range(1, 17) if (1 - share**r) ** (2 * permutations // r) <= MISSED]
    return max(fits, default=1)


def _sketch(percent: int, permutations: int):
    """A column function for the size, a digest, the bands and the packed signature of each shingle set."""
    rows, packed = band_rows(percent, permutations), _packed(permutations)

    def sketch_some(texts: list[str | None]) -> pd.DataFrame:
        members, counts = shingle_sets(texts)
        same, bands, bits = [None] * len(texts), [[]] * len(texts), np.zeros((len(texts), len(packed)), dtype=np.int64)
        full = np.flatnonzero(counts)
        if len(full):
            signatures = min_max_sketches(members, counts[full], permutations)
            bits[full] = pack(signatures)
            # A band takes values from all over the signature, so that it rarely holds both ends of one permutation.
            width = signatures.shape[1] // rows
            keys = np.broadcast_to(np.arange(width, dtype=np.uint64), (len(full), width))
            for i in range(rows):
                keys = mix(keys * MULTIPLIER + signatures[:, i * width : (i + 1) * width])
            ends = np.cumsum(counts[full])
            for i, start, end, own in zip(full, ends - counts[full], ends, keys.view(np.int64)):
                same[i], bands[i] = xxhash.xxh3_128_digest(members[start:end].tobytes()), own
        return pd.DataFrame({"n_shingles": counts, "same": same, "bands": bands} | dict(zip(packed, bits.T)))

    def sketch(texts: pd.Series) -> pd.DataFrame:
        parts, size, start = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= TOGETHER or end == len(texts):
                parts.append(sketch_some(texts.iloc[start:end].tolist()))
                size, start = 0, end
        return pd.concat(parts, ignore_index=True) if parts else sketch_some([])

    schema = "n_shingles long, same binary, bands array<long>, " + ", ".join(f"{name} long" for name in packed)
    return F.pandas_udf(sketch, schema).asNondeterministic()


def _packed(permutations: int) -> list[str]:
    """Names of the columns that hold four bits of each signature value."""
    return [f"packed{i}" for i in range(2 * permutations * 4 // 64)]


def pack(signatures: np.ndarray) -> np.ndarray:
    """Four well-mixed bits of every signature value: all first bits, then all second bits, and so on."""
    mixed = mix(signatures.astype(np.uint64))
    bits = [(mixed >> np.uint64(i) & np.uint64(1)).astype(bool) for i in range(4)]
    return np.ascontiguousarray(np.packbits(np.hstack(bits), axis=1)).view(np.int64)


def _plausible(percent: int, permutations: int, left: str, right: str) -> Column:
    """Whether packed signatures agree as often as those of texts at the threshold do.

    Five standard deviations are allowed for chance, so fewer than one in a million
    true links is lost.
    """
    values, packed = 2 * permutations, _packed(permutations)
    differ = (1 - percent / 100) * 15 / 16
    most = values * differ + 5 * math.sqrt(values * differ * (1 - differ))
    changed = [F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}")) for name in packed]
    words = len(packed) // 4
    unequal = [F.bit_count(functools.reduce(Column.bitwiseOR, changed[i::words])) for i in range(words)]
    return functools.reduce(operator.add, unequal) <= int(most)


def _near_size(percent: int, left: str, right: str) -> Column:
    """Whether two sets are close enough in size to be alike."""
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _alike(percent: int):
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        shingles = functools.lru_cache(maxsize=8)(shingle_set)  # pairs of one text come in a row
        found = []
        for a, b in zip(left, right):
            a, b = shingles(a), shingles(b)
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(found, dtype=bool)

    return F.pandas_udf(alike, "boolean").asNondeterministic()


def _small(ids: DataFrame) -> DataFrame:
    """A list of ids that is broadcast if its size allows, so that joins with it move no other rows."""
    return broadcast_if_small(ids, MAX_BROADCAST_IDS)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts that are needed, so that joins don't move the others."""
    return texts.join(_small(store(ids.toDF("id").distinct())), "id", "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are alike."""
    texts = _texts_of(pairs.select("a").union(pairs.select("b")), texts)
    joined = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return joined.withColumn("alike", _alike(percent)("left", "right")).filter("alike").select("a", "b")


def _shingle_changes(sets: DataFrame) -> DataFrame:
    """Rows of ``hub``, ``shingle`` and ``n`` whose sums tell how many sets around a hub hold a shingle.

    Most sets of a group are almost equal.  Each is compared with the hub's own: a set that
    has most of it gives only the shingles in which the two differ, so the rows of a group
    are its changes and not all that its texts have in common.
    """
    models = store(sets.groupBy("hub").agg(F.min_by("shingles", F.col("id") != F.col("hub")).alias("model")))
    missing, equal = F.array_except("model", "shingles"), F.array_intersect("shingles", "model")
    like = F.size(missing) < F.size(equal)
    compared = store(
        sets.join(models, "hub").select(
            "hub",
            F.when(like, F.array_except("shingles", "model")).otherwise(F.col("shingles")).alias("more"),
            F.when(like, missing).alias("less"),
        )
    )
    likes = compared.filter("less is not null").groupBy("hub").agg(F.count("*").alias("n"))
    return (
        compared.select("hub", F.explode("more").alias("shingle"), F.lit(1).alias("n"))
        .union(compared.select("hub", F.explode("less").alias("shingle"), F.lit(-1).alias("n")))
        .union(models.join(likes, "hub").select("hub", F.explode("model").alias("shingle"), "n"))
    )


def _close_changes(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All pairs in groups around a ``hub`` that may be linked, found by unusual changes they have in common.

    The shingles that over half of a group has are its usual ones.  They need not be a text
    of their own, so what only the hub has changed doesn't bring all others together.
    Linked sets of n and m members differ in at most (n + m) * (1 - t) / (1 + t) of them.
    The ``excess`` of a text is its number of changes to the usual shingles, less its own
    part of this limit; two texts are linked for certain if their excesses add up to 0 or
    less.  That holds for all pairs that are not linked through the centre, the text with
    the least excess, only if one of them is far: its excess is too large for the centre.
    Such a pair must have made half the sum of their excesses as equal changes.

    Texts meet by their rarest equal change.  All others that can be equal are as common or
    more so, and shingles nobody else has added don't count, so independent changes of one
    text hardly ever meet, however many copies it has.
    """
    more, less = 100 + percent, 100 - percent
    shingles = F.pandas_udf(lambda texts: texts.map(lambda text: shingle_set(text).view(np.int64)), "array<long>")
    needed = _texts_of(groups.select("id"), texts).repartition("id").dropDuplicates(["id", "text"])
    sets = store(groups.join(needed, "id").select("hub", "id", "component", shingles("text").alias("shingles")))
    counts = store(
        _shingle_changes(sets).groupBy("hub", "shingle").agg(F.sum("n").alias("count")).filter("count > 1")
    )
    sizes = sets.groupBy("hub").agg(F.count("*").alias("size"))
    usual = store(
        counts.join(sizes, "hub").filter("2 * count > size").groupBy("hub").agg(F.collect_list("shingle").alias("usual"))
    )
    changed = store(
        sets.join(usual, "hub", "left")
        .withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
        .select(
            "hub", "id", "component", F.monotonically_increasing_id().alias("row"), F.size("shingles").alias("n"),
            F.array_except("shingles", "usual").alias("added"),
            F.array_sort(F.array_except("usual", "shingles")).alias("missing"),
        )
        .withColumn("excess", more * (F.size("added") + F.size("missing")) - less * F.col("n"))
    )
    centres = store(changed.groupBy("hub").agg(F.min(F.struct("excess", "id", "component")).alias("centre")))
    placed = changed.join(centres, "hub").withColumn("far", F.expr("excess + centre.excess > 0"))
    central = placed.filter("not far and component != centre.component").select("id", F.col("centre.id").alias("other"))

    # How many equal changes two texts can have from this one on: added ones by falling rarity, then missing ones.
    of = F.struct("id", "component", "n", "excess", "far", F.col("centre.excess").alias("least")).alias("of")
    commonest = Window.partitionBy("row").orderBy(F.desc("count"), "shingle")
    added = (
        placed.select("hub", "row", of, F.size("missing").alias("missing_left"), F.explode("added").alias("shingle"))
        .join(counts, ["hub", "shingle"])
        .select("hub", "shingle", "of", F.row_number().over(commonest).alias("added_left"), "missing_left")
    )
    missing = placed.select("hub", of, F.size("missing").alias("size"), F.posexplode("missing").alias("at", "shingle")).select(
        "hub", "shingle", "of", F.lit(0).alias("added_left"), (F.col("size") - F.col("at")).alias("missing_left")
    )
    changes = store(added.union(missing).select("hub", "shingle", "of.*", "added_left", "missing_left"))
    room = 2 * more * (F.col("added_left") + F.col("missing_left"))
    of = F.struct("id", "component", "n", "excess", "far", "added_left", "missing_left")
    x = changes.filter(F.col("far") & (room >= F.col("excess") + F.col("least"))).select("hub", "shingle", of.alias("x"))
    y = changes.filter(room > F.col("excess") - F.col("least")).select("hub", "shingle", of.alias("y"))
    equal = F.least("x.added_left", "y.added_left") + F.least("x.missing_left", "y.missing_left")
    meeting = (
        x.join(y, ["hub", "shingle"])
        .filter(F.expr("x.component != y.component and (x.id < y.id or not y.far)"))
        .filter(_near_size(percent, "x", "y") & (2 * more * equal >= F.col("x.excess") + F.col("y.excess")))
        .select("x.id", F.col("y.id").alias("other"))
    )
    return central.union(meeting).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def near_duplicates(
    texts: DataFrame, percent: int = 80, permutations: int = PERMUTATIONS, computed: bool = False
) -> DataFrame:
    """Group texts whose sets of five-word shingles are alike, directly or through others.

    ``permutations`` gives half the length of the signatures: a multiple of 32, more for
    longer texts.  ``texts`` has two columns, an orderable ``id`` and ``text``.  Texts are linked when
    100 * intersection >= ``percent`` * union.  Returns one row per input row: ``id``,
    ``n_shingles`` and ``component``, the smallest id reachable.  Null and wordless
    texts and rows without an id are linked with nothing.  Repeated rows come back as
    often as they came in.  Texts are read several times: with ``computed`` they are stored
    first, so that what computes them runs once, and not beside the Python workers that sketch them.

    Equal sets are merged first, so a thousand copies count as one text.  In each band
    all texts are then compared with the one that shares most bands with others.  That
    is the text a family was copied from, or one close to it, so this joins most large
    families at a linear cost.  What is left are bands that hold several components.
    There, texts of different components are compared if their signatures are close, or,
    in large groups, if they have changed the common text in the same way.
    """
    texts = texts.toDF("id", "text")
    if computed:
        texts = store(texts)
    sketched = store(
        texts.select("id", F.monotonically_increasing_id().alias("row"), _sketch(percent, permutations)("text").alias("s"))
        .select("id", "row", "s.*")
    )
    sets = sketched.filter("id is not null and n_shingles > 0")
    first = store(sets.groupBy("same").agg(F.min(F.struct("id", "row")).alias("first")).select("same", "first.*"))
    sketch = F.struct(F.col("n_shingles").alias("n"), *_packed(permutations)).alias("sketch")
    copies = store(sets.select("row").join(first.select("row"), "row", "left_anti"))
    distinct = sets.join(_small(copies), "row", "left_anti")
    # A band is shuffled once, with nothing but a row number: most bands belong to one text and go no further.
    sizes = F.count("*").over(Window.partitionBy("band"))
    repeated = distinct.select("row", F.explode("bands").alias("band")).withColumn("size", sizes).filter("size > 1")
    shared = store(store(repeated).join(first.select("row", "id"), "row").select("id", "band", "size"))
    sketches = store(distinct.join(_small(shared.select("id").distinct()), "id", "left_semi").select("id", sketch))
    fame = shared.groupBy("id").agg(F.sum("size").alias("fame"))
    hubs = shared.join(fame, "id").groupBy("band").agg(F.max(F.struct("fame", "id")).alias("hub"))
    stars = materialize(
        shared.join(hubs.select("band", F.col("hub.id").alias("hub")), "band")
        .filter("id != hub")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        .distinct()
        .join(sketches.toDF("a", "x"), "a")
        .join(sketches.toDF("b", "y"), "b")
        .filter(_near_size(percent, "x", "y") & _plausible(percent, permutations, "x", "y"))
        .select("a", "b")
    )
    links = materialize(_confirmed(stars, texts, percent))
    components = connected_components(links)

    placed = (
        shared.join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("id", "band", F.coalesce("component", "id").alias("component"))
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = store(placed.join(mixed.filter("low < high").select("band"), "band", "left_semi").join(hubs, "band"))
    # Texts of a band that all lie around one more famous hub are compared there, or a family would be compared again
    # around each of its members that is a hub of some bands.
    tops = members.groupBy("id").agg(F.max("hub").alias("top"))
    tops = members.join(tops, "id").groupBy("band").agg(F.min("top").alias("low"), F.max("top").alias("high"))
    hub = F.when(F.col("low") == F.col("high"), F.col("high")).otherwise(F.col("hub"))
    groups = materialize(members.join(tops, "band").select(hub["id"].alias("hub"), "id", "component").distinct())
    sizes = groups.groupBy("hub").agg(F.count("*").alias("size"))
    small = groups.join(sizes.filter(F.col("size") <= SMALL_GROUP), "hub").join(sketches, "id")
    compared = (
        small.select("hub", F.col("id").alias("a"), F.col("component").alias("other"), F.col("sketch").alias("x"))
        .join(small.select("hub", F.col("id").alias("b"), "component", F.col("sketch").alias("y")), "hub")
        .filter(F.expr("a < b and component != other"))
        .filter(_near_size(percent, "x", "y") & _plausible(percent, permutations, "x", "y"))
        .select("a", "b")
    )
    large = store(groups.join(sizes.filter(F.col("size") > SMALL_GROUP), "hub", "left_semi"))
    rest = compared.union(_close_changes(large, texts, percent)).distinct().join(stars, ["a", "b"], "left_anti")
    more = materialize(_confirmed(materialize(rest), texts, percent))
    if not more.isEmpty():
        components = connected_components(links.union(more))

    classes = (
        first.drop("row").join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("same", F.coalesce("component", "id").alias("component"))
    )
    return sketched.join(classes, "same", "left").select(
        "id", "n_shingles", F.coalesce(F.when(F.col("id").isNotNull(), F.col("component")), "id").alias("component")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 percent, and whether it is the one to keep."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(documents.select("doc_id", "text"), 85).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
