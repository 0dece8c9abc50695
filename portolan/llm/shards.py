"""Shards of nearly equal size, cut along sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.session import materialize

SHARDS = 40
RANGES = 400
"""Key ranges that are sorted apart from each other."""
SAMPLES_PER_RANGE = 25
OVERHEAD = 16
"""Bytes a record takes beside its text."""
LOWEST = -(1 << 63)


def _splitters(records: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Keys that cut the records into ranges of about equal bytes.

    A record is drawn with a chance in proportion to its size, by its hash, so that a
    task that runs again draws the same ones.  The sample's size depends on ``ranges``
    alone.
    """
    step = max(total // (ranges * SAMPLES_PER_RANGE), 1)
    draw = F.pmod(F.xxhash64("text_hash", "order_id", F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = records.filter(draw * step < F.col("size")).select("text_hash", "order_id", "size").collect()
    splitters, weight = [], 0
    for row in sorted(drawn):
        weight += max(row["size"], step)
        if weight >= step * SAMPLES_PER_RANGE:
            splitters.append((row["text_hash"], row["order_id"]))
            weight = 0
    return sorted(set(splitters))


def _range_of(key: Column, splitters: list[tuple[int, int]]) -> Column:
    """How many splitters lie at or below a key: first among every 20th, then among the 20 after it."""
    block = 20

    def array(keys):
        pairs = [F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in keys]
        return F.array(*pairs) if pairs else F.expr("cast(array() as array<struct<a:bigint,b:bigint>>)")

    def below(keys):
        return F.size(F.filter(keys, lambda k: k <= key))

    coarse = below(array(splitters[block - 1 :: block])) * block
    return coarse + below(F.slice(array(splitters), coarse + 1, F.lit(block)))


def assign_shards(documents: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """Give each document a shard, so that all shards hold nearly the same bytes.

    Documents are ordered by the hash of their text, then by ``doc_id``, so equal texts
    lie side by side; a group of copies is cut only where a shard is full.  Sampled
    splitters part this order into ranges, which are sorted on their own.  Their exact
    sizes then say where shards begin, and a range that is too full for one shard is
    divided.  Shard sizes differ by at most one document.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the place in
    the shard.  Null texts are empty, null ids come first, and repeated rows each get a
    slot.
    """
    text = F.coalesce("text", F.lit(""))
    records = materialize(
        documents.select(
            "doc_id",
            F.coalesce("doc_id", F.lit(LOWEST)).cast("long").alias("order_id"),
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    total = records.agg(F.sum("size")).first()[0] or 1
    key = F.struct(F.col("text_hash").alias("a"), F.col("order_id").alias("b"))
    ranged = records.withColumn("range", _range_of(key, _splitters(records, total, ranges)))

    # One row per range: small enough for one task and for a broadcast.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_ahead"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_ahead"),
        )
    )
    within = Window.partitionBy("range").orderBy("text_hash", "order_id")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = materialize(
        ranged.withColumn("bytes_before", F.sum("size").over(running) - F.col("size"))
        .withColumn("rows_before", F.row_number().over(within) - 1)
        .join(F.broadcast(ahead), "range")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.expr(f"cast((bytes_ahead + bytes_before) * {shards} div {total} as int)").alias("shard"),
            (F.col("rows_ahead") + F.col("rows_before")).alias("place"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
