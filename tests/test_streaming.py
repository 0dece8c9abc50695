"""Streaming loads give the batch result whatever the batch split and restarts."""

import os

from pyspark.sql import functions as F

import compare
from portolan.operators.cleaning import prepare_codebook
from portolan.plans.warehouse import Warehouse
from portolan.sources.catalog import ARRIVALS_FACT
from portolan.sources.versions import StoredTables
from portolan.streaming import arrivals as streams


def split_raw_arrivals(spark, raw_dir, folder, pieces, order_by=None):
    """Copy the raw arrivals into ``pieces`` files (ordered by a column when given)."""
    df = spark.read.parquet(f"{raw_dir}/arrival_records.parquet")
    if order_by:
        df = df.repartitionByRange(pieces, F.col(order_by).asc_nulls_first())
    else:
        df = df.repartition(pieces)
    df.write.mode("overwrite").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    # The file source takes files oldest first: make the order the file order.
    for i, name in enumerate(files):
        os.utime(os.path.join(folder, name), (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return files


def test_stream_arrival_facts_survives_restart(spark, scratch_dir):
    raw = compare.data_dir("sf0.001")
    wh = Warehouse.from_raw(spark, raw)
    source = f"{scratch_dir}/source"
    split_raw_arrivals(spark, raw, source, 4)
    store, checkpoint = f"{scratch_dir}/fact", f"{scratch_dir}/checkpoint"
    # First run reads one file per micro-batch; a second run after the stop finds nothing new.
    for _ in range(2):
        out = streams.stream_arrival_facts(
            spark, source, wh.codebook, wh.dimension, wh.aliases, store, checkpoint, max_files_per_trigger=1
        )
    batch = [tuple(r) for r in wh.arrivals.collect()]
    assert compare.differences([tuple(r) for r in out.collect()], batch) == []


def test_change_log_leaves_earlier_files_and_merges_runs(spark, scratch_dir):
    def batch(*rows):
        full = [tuple(dict(immigration_id=i, birth_year=year).get(c) for c in ARRIVALS_FACT.columns) for i, year in rows]
        return spark.createDataFrame(full, ARRIVALS_FACT.schema)

    def files():
        paths = (os.path.join(folder, name) for folder, _, names in os.walk(f"{scratch_dir}/fact") for name in names)
        return {path: os.stat(path).st_mtime_ns for path in paths}

    batches = [batch((1, 1980), (2, 1970)), batch((1, 1975)), batch(), batch((2, 1990), (3, None)), batch((3, 2000)), batch((4, 1))]
    for number, rows in enumerate(batches):
        before = files()
        streams.log_changes(scratch_dir, rows, number, merged_runs=2)
        assert before.items() <= files().items()
    streams.log_changes(scratch_dir, batches[-1], len(batches) - 1, merged_runs=2)  # comes again after a stop
    found = {(r.immigration_id, r.birth_year) for r in streams.streamed_arrivals(spark, scratch_dir).collect()}
    assert found == {(1, 1975), (2, 1970), (3, 2000), (4, 1)}
    runs = StoredTables(spark, scratch_dir).entries[streams.ARRIVAL_CHANGES.name]
    assert len(runs) <= 3


def test_a_single_run_is_read_without_a_shuffle(spark, scratch_dir):
    row = F.lit(None)
    batch = spark.range(3).select(*(
        (F.col("id") if f.name == "immigration_id" else row).cast(f.dataType).alias(f.name) for f in ARRIVALS_FACT.schema
    ))
    for number, moved in enumerate((False, True)):
        streams.log_changes(scratch_dir, batch, number)
        found = streams.streamed_arrivals(spark, scratch_dir)
        assert ("Exchange" in found._jdf.queryExecution().executedPlan().toString()) == moved
        assert sorted(r.immigration_id for r in found.collect()) == [0, 1, 2]


def test_stream_goes_on_with_files_that_came_after_a_stop(spark, scratch_dir):
    raw = compare.data_dir("sf0.001")
    for name in os.listdir(raw):
        if name != "arrival_records.parquet":
            os.symlink(f"{raw}/{name}", f"{scratch_dir}/{name}")
    files = split_raw_arrivals(spark, raw, f"{scratch_dir}/all", 4)
    source = f"{scratch_dir}/arrival_records.parquet"
    os.mkdir(source)
    for half in (files[:2], files[2:]):
        for name in half:
            os.link(f"{scratch_dir}/all/{name}", f"{source}/{name}")
        out = streams.stream_origin_counts_from_raw(spark, scratch_dir, f"{scratch_dir}/kept")
    expected = Warehouse.from_raw(spark, raw).staged.groupBy("i94res").count().collect()
    assert compare.differences([tuple(r) for r in out.collect()], [tuple(r) for r in expected]) == []


def test_stream_origin_counts_match_batch(spark, scratch_dir):
    raw = compare.data_dir("sf0.001")
    source = f"{scratch_dir}/source"
    split_raw_arrivals(spark, raw, source, 3)
    codebook = prepare_codebook(spark.read.parquet(f"{raw}/arrival_codes.parquet"))
    store, checkpoint = f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint"
    for _ in range(2):
        out = streams.stream_origin_counts(spark, source, codebook, store, checkpoint, max_files_per_trigger=1)
    staged = Warehouse.from_raw(spark, raw).staged
    expected = staged.groupBy("i94res").count().collect()
    assert compare.differences([tuple(r) for r in out.collect()], [tuple(r) for r in expected]) == []


def test_stream_daily_port_counts_with_late_filings(spark, scratch_dir):
    raw = compare.data_dir("sf0.001")
    source = f"{scratch_dir}/source"
    split_raw_arrivals(spark, raw, source, 5, order_by="dtadfile")  # filing order, undated rows first
    codebook = prepare_codebook(spark.read.parquet(f"{raw}/arrival_codes.parquet"))
    store, checkpoint = f"{scratch_dir}/ports", f"{scratch_dir}/checkpoint"
    out = streams.stream_daily_port_counts(spark, source, codebook, store, checkpoint, max_files_per_trigger=1)
    staged = Warehouse.from_raw(spark, raw).staged
    from portolan.functions import normalize_text, sas_date

    expected = (
        staged.select(normalize_text("i94port").alias("port"), sas_date("arrdate").alias("arrival_date"))
        .where(F.col("arrival_date").isNotNull())
        .groupBy("port", "arrival_date")
        .count()
    )
    assert compare.differences([tuple(r) for r in out.collect()], [tuple(r) for r in expected.collect()]) == []


def test_streams_read_every_file_of_a_raw_table(spark, scratch_dir):
    raw = compare.data_dir("sf0.001")
    for name in os.listdir(raw):
        if name != "arrival_records.parquet":
            os.symlink(f"{raw}/{name}", f"{scratch_dir}/{name}")
    split_raw_arrivals(spark, raw, f"{scratch_dir}/arrival_records.parquet", 3)
    out = streams.stream_origin_counts_from_raw(spark, scratch_dir)
    expected = Warehouse.from_raw(spark, raw).staged.groupBy("i94res").count().collect()
    assert compare.differences([tuple(r) for r in out.collect()], [tuple(r) for r in expected]) == []
