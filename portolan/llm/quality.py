"""A ledger of quality rules: measure every text once, decide by policy afterwards."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.texts import per_text

WINDOW = 8
_SYMBOLS = re.compile(r"[#*$%&|<>]")

RULES = {
    # name: SQL condition under which a text fails; the order gives the bits
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "word_length": "n_words > 0 and (word_chars < 3 * n_words or word_chars > 10 * n_words)",
}
POLICIES = {
    "basic": ["few_words", "repeated_words"],
    "web-1": list(RULES),
}
"""Named sets of rules that reject a text.  Add a version; never change an old one."""

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def measure(text: str) -> tuple[int, ...]:
    """The measurements of ``MEASURES`` for one text.

    Words are runs of characters other than space and 0x09-0x0D.  A repeated word lies
    in a window of eight words that occurs twice or more, the first time included.
    """
    data = text.encode()
    words = data.split()
    seen: dict[bytes, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))
    covered = 0
    if len(words) > WINDOW:
        windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(numbers, WINDOW))
        counts: dict[bytes, int] = {}
        keys = [window.tobytes() for window in windows]
        for key in keys:
            counts[key] = counts.get(key, 0) + 1
        if len(counts) < len(keys):
            starts = np.fromiter((counts[key] > 1 for key in keys), dtype=np.int64, count=len(keys))
            covered = int(np.count_nonzero(np.convolve(starts, np.ones(WINDOW, dtype=np.int64))))
    lines = [line for line in data.split(b"\n") if line.split()]
    # Continuation bytes start no character.
    letters = b"".join(words)
    chars = int(np.count_nonzero((np.frombuffer(letters, dtype=np.uint8) & 0xC0) != 0x80))
    return len(words), chars, len(_SYMBOLS.findall(text)), len(lines), len(lines) - len(set(lines)), covered


def quality_ledger(documents: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct ``into``: all measurements and ``failed``, a bit for each rule that fails.

    Null texts count as empty, and so fail for want of words.
    """
    measured = documents.withColumn(into, per_text(measure, MEASURES)(documents[text]))
    names = [field.split()[0] for field in MEASURES.split(", ")]
    failed = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        for name in names:
            condition = re.sub(rf"\b{name}\b", f"`{into}`.{name}", condition)
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0).cast("long"))
    return measured.withColumn(into, F.col(into).withField("failed", failed))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def passes(failed: Column, policy: str) -> Column:
    """Whether no rule of the policy fails."""
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str, failed: str = "quality.failed") -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only it rejects.

    Texts are first counted by their failure bits, so only a few rows are compared.
    """
    masks = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("bits")).count()
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
            for rule in POLICIES[policy]
        )
    )
    return (
        masks.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measurements, failure bits and the verdict of the current web policy."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return quality_ledger(documents).select(
        "doc_id",
        *(f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (~passes(F.col("quality.failed"), "basic")).alias("base_failed"),
        passes(F.col("quality.failed"), "web-1").alias("kept"),
        F.col("quality.failed").alias("failed_rules"),
    )
