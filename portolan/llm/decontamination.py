"""Benchmark passages in training texts, found by winnowing and extended to whole windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.session import materialize

WINDOW = 10
"""Consecutive words that count as a shared passage."""
GRAM = 5
BLOCK = 256
"""Window starts in a block; blocks overlap so that every window lies in one of them."""
BROADCAST_BYTES = 64 << 20
FINGERPRINT_BYTES = 64

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def _windows(words: str, length: int, make) -> Column:
    """``make`` applied to each run of ``length`` consecutive words, in order."""
    last = f"size({words}) - {length - 1}"
    starts = F.expr(f"if({last} > 0, sequence(1, {last}), array())").cast("array<int>")
    return F.transform(starts, lambda i: make(F.slice(words, i, length)))


def _fingerprints(words: str, short: list[int]) -> Column:
    """Hashes that two texts are sure to share if they share a window.

    Of the grams in each window the smallest hash is kept, and equal windows keep
    equal ones.  Benchmark items shorter than a window have no such guarantee, so for
    their lengths every gram is kept.
    """
    width = WINDOW - GRAM + 1
    kept = F.transform(
        F.expr(f"if(size(grams) >= {width}, sequence(1, size(grams) - {width - 1}), array())").cast("array<int>"),
        lambda i: F.array_min(F.slice("grams", i, width)),
    )
    return F.array_distinct(F.concat(kept, *(_windows(words, n, F.xxhash64) for n in short)))


def _fingerprinted(table: DataFrame, short: list[int]) -> DataFrame:
    with_grams = table.withColumn("grams", _windows("words", GRAM, F.xxhash64))
    return with_grams.withColumn("print", F.explode(_fingerprints("words", short))).drop("grams")


def _sized(table: DataFrame) -> DataFrame:
    """Broadcast a stored table of fingerprints only if it is known to be small."""
    return F.broadcast(table) if table.count() * FINGERPRINT_BYTES <= BROADCAST_BYTES else table


def find_contamination(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words and items in each text.

    ``texts`` has columns ``key`` and ``text``, where equal keys mean equal texts;
    ``benchmark`` has ``item_id`` and ``text``.  Returns, for contaminated texts only,
    ``key``, ``n_hit`` (words inside any shared window) and ``items`` (their ids as
    sorted strings).  An item shorter than a window is one window; one without words
    matches nothing.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted(row.length for row in items.select("length").distinct().collect())
    short = [n for n in lengths if n < WINDOW]

    def spelled(length: int) -> Column:
        return _windows("words", length, lambda w: F.concat_ws(" ", w))

    item_windows = items.withColumn("windows", F.lit(None).cast("array<string>"))
    for n in lengths:
        item_windows = item_windows.withColumn("windows", F.when(F.col("length") == n, spelled(n)).otherwise(F.col("windows")))
    item_windows = materialize(item_windows.select("item_id", F.explode("windows").alias("window")).distinct())
    prints = materialize(_fingerprinted(items.select("words"), short).select("print").distinct())

    split = texts.select("key", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    blocks = split.select(
        "key", "words", F.explode(F.expr(f"sequence(0, size(words) - 1, {BLOCK})")).alias("base")
    ).select("key", "base", F.slice("words", F.col("base") + 1, BLOCK + WINDOW - 1).alias("words"))
    # Few blocks share a fingerprint; only those are searched window by window.
    suspects = materialize(
        _fingerprinted(blocks, short)
        .join(_sized(prints), "print", "left_semi")
        .select("key", "base", "words")
        .distinct()
    )
    found = None
    for n in lengths:
        at = suspects.select("key", "base", F.posexplode(spelled(n)).alias("start", "window"))
        at = at.select("key", (F.col("base") + F.col("start")).alias("start"), F.lit(n).alias("length"), "window")
        found = at if found is None else found.union(at)
    if found is None:
        return texts.select("key", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    windows = item_windows.select("window").distinct()
    hits = materialize(found.join(_sized(materialize(windows)), "window", "left_semi").distinct())

    before = Window.partitionBy("key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = (
        hits.select("key", F.greatest(fresh, F.lit(0)).alias("fresh"))
        .groupBy("key")
        .agg(F.sum("fresh").cast("long").alias("n_hit"))
    )
    named = (
        hits.select("key", "window").distinct().join(_sized(item_windows), "window")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    return covered.join(named, "key", "left").withColumn("items", F.coalesce("items", F.array().cast("array<string>")))


def mark_contamination(documents: DataFrame, benchmark: DataFrame, into: str = "contamination") -> DataFrame:
    """Add a struct ``into`` with ``n_hit`` and ``items`` to every document.

    Equal texts are searched once.
    """
    key = F.sha2(F.coalesce(documents["text"], F.lit("")), 256)
    found = find_contamination(documents.select(key.alias("key"), "text"), benchmark)
    found = materialize(found).select(
        F.col("key").alias(f"{into}_key"),
        F.struct("n_hit", "items").alias(into),
    )
    clean = F.struct(F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    return (
        documents.withColumn(f"{into}_key", key)
        .join(found, f"{into}_key", "left")
        .drop(f"{into}_key")
        .withColumn(into, F.coalesce(into, clean))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )
