"""From raw documents to a clean, tokenised training corpus, in five stages.

Each stage is written as Parquet below the session's shared folder and read back as the
input of the next, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.decontamination import mark_contamination
from portolan.llm.near_duplicates import MAX_BROADCAST_IDS, near_duplicates
from portolan.llm.pieces import MODEL, encode_texts
from portolan.llm.quality import passes, quality_ledger
from portolan.llm.secrets import RANKS, scan_secrets
from portolan.session import broadcast_if_small, shared_dir, store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the web policy rejects."""
    return quality_ledger(docs).filter(passes(F.col("quality.failed"), "web-1")).drop("quality")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of exact copies.

    Documents are told apart by id and text, so different texts that share an id all stay.
    Documents without an id can't be grouped and all stay.
    """
    version = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    keyed = docs.withColumn("version", version)
    groups = near_duplicates(keyed.select("version", "text"))
    removed = store(groups.filter("id != component").select(F.col("id").alias("version")).distinct())
    repeated = store(keyed.groupBy("version").count().filter("version is not null and count > 1").select("version"))
    # Lists of versions are broadcast if their size allows, so that whole documents stay where they are.
    removed, repeated = (broadcast_if_small(versions, MAX_BROADCAST_IDS) for versions in (removed, repeated))
    single = keyed.join(repeated, "version", "left_anti")
    once = keyed.join(repeated, "version", "left_semi").dropDuplicates(["version"])
    kept = [rows.join(removed, "version", "left_anti").select(docs.columns) for rows in (single, once)]
    return kept[0].union(kept[1])


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    marked = mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.filter("contamination.n_hit = 0").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    scanned = scan_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    clean = F.when(F.size("secrets.spans") > 0, F.col("secrets.redacted")).otherwise(F.col("text"))
    changed = scanned.withColumn("text", clean)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text and the bytes they cover."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encoded.select(*docs.columns, "pieces.ids", "pieces.borders")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("secret removal", remove_secrets),
    ("tokenising", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
