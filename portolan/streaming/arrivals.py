"""Structured Streaming loads of the raw arrival records.

Raw records are read as a file stream with the declared schema; the code book,
aliases and dimension are static inputs joined to every micro-batch.  Each
query keeps its progress and state in a checkpoint folder, so a stopped query
restarts where it left off, and writes through ``foreachBatch`` sinks that are
idempotent per batch (a replayed batch rewrites the same rows).
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions import normalize_text, sas_date
from portolan.plans.warehouse import (
    FACT_ORDER_COLUMNS,
    FACT_YEAR,
    Warehouse,
    arrival_fact_columns,
    clean_residence,
    code_keys,
    stage_arrivals,
    warehouse_root,
)
from portolan.operators.cleaning import decode_codes, prepare_codebook
from portolan.operators.dimensions import lookup_key
from portolan.session import materialize
from portolan.sources.catalog import ARRIVAL_RECORDS, ARRIVALS_FACT, RawInputs, is_folder
from portolan.plans.incremental import partition_filter
from portolan.sources.tables import TableSpec, conform, read_table, spec
from portolan.sources.versions import StoredTables

LATE_FILING = "200 days"
"""How long after an arrival its record may still be filed."""

MERGED_RUNS = 16
"""So many runs of changes of one tier are merged into one run of the next."""


def read_arrival_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_pattern: str | None = None
) -> DataFrame:
    """Raw arrival records as an unbounded stream of the Parquet files arriving in
    folder ``source`` (only names matching ``file_pattern`` when given), read
    with the declared schema."""
    reader = spark.readStream.schema(ARRIVAL_RECORDS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def _replace_partitions(
    batch: DataFrame, store: str, table: TableSpec, keys: Sequence[str], partition_col: str, first: bool
) -> None:
    """Replace the rows of ``batch``'s keys in a partitioned table.

    Only partitions that receive a batch row are rewritten (dynamic partition
    overwrite); their other rows are kept.  The new content is checkpointed
    before the write, so the write never reads the partitions it replaces.
    Rewriting the same batch twice gives the same table.
    """
    spark = batch.sparkSession
    rows = conform(batch, table)
    if first:
        content = rows
    else:
        rows = materialize(rows)
        touched = [r[0] for r in rows.select(partition_col).distinct().collect()]  # bounded: buckets or days
        stored = read_table(spark, store, table).where(partition_filter(partition_col, touched))
        kept = stored.join(rows.select(*keys), list(keys), "left_anti")
        content = materialize(kept.unionByName(rows))
    (
        content.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(store)
    )


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _merge_sink(store: str, table: TableSpec, keys: Sequence[str], partition_col: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        first = not _table_exists(batch.sparkSession, store)
        _replace_partitions(batch, store, table, keys, partition_col, first)

    return sink


def _run(query_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------ arrivals fact


def _ordered_min(columns: Sequence[str]) -> Column:
    """Aggregate picking the row that is first by ``columns`` ascending, NULLs
    last: the minimum of a struct holding a NULL flag before each value."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.min(F.struct(*parts))


ARRIVAL_CHANGES = TableSpec(
    "fact.arrival_changes",
    T.StructType([*ARRIVALS_FACT.schema.fields, T.StructField("run", T.StringType(), True)]),
    ("run",),
)
"""Rows of the arrivals fact as batches brought them, one run per batch or merged batches."""


def _first_rows(changes: DataFrame) -> DataFrame:
    """Per admission id, the row that is first by the fact's ordering."""
    best = changes.groupBy("immigration_id").agg(_ordered_min(FACT_ORDER_COLUMNS).alias("_best"))
    return best.select("immigration_id", *[F.col(f"_best.{c}").alias(c) for c in FACT_ORDER_COLUMNS])


def log_changes(root: str, batch: DataFrame, batch_id: int, merged_runs: int = MERGED_RUNS) -> None:
    """Add the rows of one batch, one per id, to the change log under ``root``, and publish it.

    Earlier files stay untouched.  When ``merged_runs`` runs of a tier have gathered,
    their first rows are written as one run of the next tier, so a row is rewritten once
    per tier and readers never meet many runs.  A batch may come again after a stop:
    repeated rows don't change which one is first.
    """
    tables = StoredTables(batch.sparkSession, root)
    tier, runs = 0, [f"0-{batch_id}"]
    tables.replace(batch.withColumn("run", F.lit(runs[0])), ARRIVAL_CHANGES, runs)
    while True:
        stored = [part.removeprefix("run=") for part in tables.entries[ARRIVAL_CHANGES.name]]
        runs = [run for run in stored if run.startswith(f"{tier}-")]
        if len(runs) < merged_runs:
            break
        tier += 1
        merged = _first_rows(tables.read(ARRIVAL_CHANGES).where(F.col("run").isin(runs)))
        tables.replace(merged.withColumn("run", F.lit(f"{tier}-{batch_id}")), ARRIVAL_CHANGES, runs)
    tables.publish()


def streamed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals fact as the change log under ``root`` has it now.

    A run holds an id once, so a single run is read as it is.
    """
    tables = StoredTables(spark, root)
    changes = tables.read(ARRIVAL_CHANGES)
    several = len(tables.entries[ARRIVAL_CHANGES.name]) > 1
    return conform(_first_rows(changes) if several else changes, ARRIVALS_FACT)


def arrival_fact_stream(
    records: DataFrame, codebook: DataFrame, dimension: DataFrame, aliases: DataFrame, year: int = FACT_YEAR
) -> DataFrame:
    """Streaming aggregate holding, per admission id, the first row seen so far
    by the fact's ordering (state: one row per id)."""
    staged = stage_arrivals(records, codebook)
    in_year = staged.where(F.col("i94yr") == year)
    keyed = lookup_key(clean_residence(in_year, aliases), dimension, "_residence", "origin_country_id")
    return _first_rows(keyed.select(*arrival_fact_columns()))


def stream_arrival_facts(
    spark: SparkSession,
    source: str,
    codebook: DataFrame,
    dimension: DataFrame,
    aliases: DataFrame,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Build the arrivals fact from a stream of raw records and return it.

    Each micro-batch adds the rows of its ids to a change log under ``store``.  Of the
    rows of an id the first by the fact's ordering counts, so the result after the whole
    stream has been read equals the batch fact whatever the batch split, order or restarts.
    """
    records = read_arrival_stream(spark, source, max_files_per_trigger, file_pattern)
    stream = arrival_fact_stream(records, codebook, dimension, aliases)
    _run(stream.writeStream.outputMode("update").foreachBatch(functools.partial(log_changes, store)), checkpoint)
    return streamed_arrivals(spark, store)


# ------------------------------------------------------- running origin counts

ORIGIN_COUNTS = spec("stream.origin_counts", [("residence_label", "string"), ("arrivals", "bigint")])


def stream_origin_counts(
    spark: SparkSession, source: str, codebook: DataFrame, store: str, checkpoint: str,
    max_files_per_trigger: int | None = None, file_pattern: str | None = None,
) -> DataFrame:
    """Running arrivals per decoded residence label (every row counts).

    Labels come from a code book, so the result is small: each batch writes the
    complete current counts, replacing the table.
    """
    records = read_arrival_stream(spark, source, max_files_per_trigger, file_pattern)
    decoded = decode_codes(records.select("i94res"), codebook, {"i94res": code_keys()["i94res"]})
    counts = decoded.groupBy(F.col("i94res").alias("residence_label")).agg(F.count(F.lit(1)).alias("arrivals"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        conform(batch, ORIGIN_COUNTS).write.mode("overwrite").parquet(store)

    _run(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return conform(spark.read.parquet(store), ORIGIN_COUNTS)


# ------------------------------------------------------ daily port counts

PORT_DAY_COUNTS = spec(
    "stream.port_day_counts", [("port", "string"), ("arrival_date", "date"), ("arrivals", "bigint")]
)


def stream_daily_port_counts(
    spark: SparkSession, source: str, codebook: DataFrame, store: str, checkpoint: str,
    late_filing: str | None = None, max_files_per_trigger: int | None = None, file_pattern: str | None = None,
) -> DataFrame:
    """Arrivals per decoded port and arrival day from a stream ordered by filing.

    Every row with an arrival day counts, including records filed months
    later: the running count of a (port, day) stays open, so the result after
    the whole stream equals the batch count.  State holds one row per port and
    day (a few hundred thousand per year of arrivals).  Passing
    ``late_filing`` (for example ``LATE_FILING``) adds a watermark on the
    arrival day: days older than the latest arrival minus that delay are
    closed and leave the state, and rows for them are no longer counted —
    right only when every record arrives within the delay, which records
    without a filing day cannot promise.  Updated counts replace their rows in
    a table partitioned by arrival day.
    """
    records = read_arrival_stream(spark, source, max_files_per_trigger, file_pattern)
    decoded = decode_codes(records.select("i94port", "arrdate"), codebook, {"i94port": code_keys()["i94port"]})
    events = decoded.select(
        normalize_text("i94port").alias("port"), sas_date("arrdate").alias("arrival_date")
    ).where(F.col("arrival_date").isNotNull())
    events = events.withColumn("_event_time", F.col("arrival_date").cast("timestamp"))
    if late_filing:
        events = events.withWatermark("_event_time", late_filing)
    counts = (
        events.groupBy("port", "_event_time")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .select("port", F.col("_event_time").cast("date").alias("arrival_date"), "arrivals")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _merge_sink(store, PORT_DAY_COUNTS, ["port", "arrival_date"], "arrival_date")
    )
    _run(writer, checkpoint)
    return conform(spark.read.parquet(store), PORT_DAY_COUNTS)


# ----------------------------------------------------------- from raw folders


def _raw_arrivals(raw: RawInputs) -> tuple[str, str | None]:
    """Folder and file pattern that stream the whole raw arrivals table.

    A folder of part files is streamed as it is.  Spark streams no single file, so for
    one its parent folder is read with the file's name as the pattern.
    """
    path = raw.path("arrival_records")
    return (path, None) if is_folder(raw.spark, path) else tuple(path.rsplit("/", 1))


def _stream_paths(spark: SparkSession, raw_root: str, name: str, root: str | None) -> tuple[str, str]:
    """Where a stream keeps its table and its progress.

    A ``root`` of the caller outlives the application, so that a later one goes on where
    this one stopped.  Without it, both lie below the shared folder of this application.
    """
    root = f"{root or warehouse_root(spark, raw_root)}/streams/{name}"
    return f"{root}/table", f"{root}/checkpoint"


def stream_arrival_facts_from_raw(spark: SparkSession, raw_root: str, root: str | None = None) -> DataFrame:
    wh = Warehouse.from_raw(spark, raw_root)
    source, pattern = _raw_arrivals(wh.raw)
    store, checkpoint = _stream_paths(spark, raw_root, "arrival_facts", root)
    return stream_arrival_facts(
        spark, source, wh.codebook, wh.dimension, wh.aliases, store, checkpoint,
        file_pattern=pattern,
    )


def stream_origin_counts_from_raw(spark: SparkSession, raw_root: str, root: str | None = None) -> DataFrame:
    raw = RawInputs(spark, raw_root)
    source, pattern = _raw_arrivals(raw)
    store, checkpoint = _stream_paths(spark, raw_root, "origin_counts", root)
    return stream_origin_counts(
        spark, source, prepare_codebook(raw.arrival_codes), store, checkpoint, file_pattern=pattern
    )


def stream_daily_port_counts_from_raw(spark: SparkSession, raw_root: str, root: str | None = None) -> DataFrame:
    raw = RawInputs(spark, raw_root)
    source, pattern = _raw_arrivals(raw)
    store, checkpoint = _stream_paths(spark, raw_root, "daily_port_counts", root)
    return stream_daily_port_counts(
        spark, source, prepare_codebook(raw.arrival_codes), store, checkpoint, file_pattern=pattern
    )
