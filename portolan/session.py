"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints only below this folder, so a
    lost executor never takes the only copy of a materialised result with it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path and spark.sparkContext.master.startswith("local"):
        # In local mode this machine is the whole cluster, so a fresh local
        # folder is shared by every executor thread.
        path = tempfile.mkdtemp(prefix="portolan-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing into the shared folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a new Parquet table in the shared folder and reading it back.

    Unlike a checkpoint the table is compressed, and later reads take only the columns
    they need.  Nothing reads the shuffle files of the write again, so Spark removes them
    at its end; else those of all steps of a job would fill the disk together.
    """
    path, conf = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}", df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted and Spark falls back to a
    shuffled join.  Counting is cheap for the small lookup tables this guards.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
