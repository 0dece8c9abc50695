"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other."""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import pieces
from portolan.llm.secrets import RANKS, vocabulary
from portolan.llm.texts import per_text
from portolan.session import store

MAX_BROADCAST_PAIRS = 2_000_000
"""Most pairs of ids, at about 40 bytes each, that are broadcast; beyond it the join shuffles."""


@functools.cache
def _entries(ranks: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary."""
    return [vocabulary(ranks).decode_single_token_bytes(i) for i in range(vocabulary(ranks).n_vocab)]


@functools.cache
def _spelling(model: str) -> list[bytes]:
    """The bytes of every piece of a SentencePiece model."""
    processor = pieces.load(model)
    return [
        bytes((int(piece[3:5], 16),)) if processor.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))
    ]


def group_labels(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two tokenizations of the same bytes, given by their token ends.

    Tokens that overlap belong to one group, directly or through others.  Each token
    points to the farthest-right token of the other side that overlaps it; where both
    end together, the left one is last and points to itself.  Following the pointers of
    pointers doubles the reach each time, until all tokens of a group point to its last.
    """
    if len(left) == 0 or len(right) == 0:
        return np.zeros(len(left), dtype=np.int64), np.zeros(len(right), dtype=np.int64)
    over_left = np.searchsorted(right, left)
    own = np.arange(len(left))
    pointers = np.concatenate([np.where(right[over_left] == left, own, len(left) + over_left), np.searchsorted(left, right)])
    while not np.array_equal(further := pointers[pointers], pointers):
        pointers = further
    last = np.zeros(len(left), dtype=np.int64)
    last[pointers[: len(left)]] = 1
    groups = (np.cumsum(last) - last)[pointers]
    return groups[: len(left)], groups[len(left) :]


@functools.cache
def _numerals(count: int) -> list[str]:
    """The first numbers as text, followed by each mark in turn."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(count)]


def _listed(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``: ids ``left`` and ``right`` with their groups ``a`` and ``b``."""
    sides = np.concatenate([2 * a, 2 * b + 1])
    order = np.argsort(sides, kind="stable")
    sides, ids = sides[order], np.concatenate([left, right])[order]
    marks = np.where(sides[1:] == sides[:-1], 0, 1 + sides[:-1] % 2)
    parts = map(_numerals(1 << 16).__getitem__, (marks << 16 | ids[:-1]).tolist()) if ids.max() < 1 << 16 else (
        f"{i}{',|;'[mark]}" for i, mark in zip(ids[:-1].tolist(), marks.tolist())
    )
    return "".join([*parts, str(ids[-1])])


def align(text: str, ranks: str, model: str) -> tuple:
    """Numbers of tokens, groups and links, a digest of the groups, and the linked ids of one text.

    Two tokens are linked if they end at the same byte.  Ids that are linked several
    times are listed once, with their number.
    """
    none = 0, 0, 0, 0, "", [], [], []
    if not text:
        return none
    data = f" {text}".encode()
    left, right = vocabulary(ranks).encode_ordinary(f" {text}"), pieces.load(model).encode(text)
    sides = list(map(_entries(ranks).__getitem__, left)), list(map(_spelling(model).__getitem__, right))
    if any(b"".join(side) != data for side in sides):
        return none
    ends = [np.cumsum(np.fromiter(map(len, side), dtype=np.int64, count=len(side))) for side in sides]
    left, right = np.array(left), np.array(right)
    a, b = group_labels(*ends)
    digest = hashlib.sha256(_listed(left, right, a, b).encode()).hexdigest()
    # The last tokens of a group end together; no others do.
    links = left[np.diff(a, append=-1) != 0] << 32 | right[np.diff(b, append=-1) != 0]
    pairs, times = np.unique(links, return_counts=True)
    return len(left), len(right), int(a[-1]) + 1, len(links), digest, pairs >> 32, pairs & 0xFFFFFFFF, times


ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a array<int>, b array<int>, times array<int>"
)


def align_tokenizers(documents: DataFrame, ranks: str, model: str, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align byte-level BPE tokens (A) with SentencePiece tokens (B) over all texts.

    Returns two tables.  The first has the columns of ``documents`` but the text, and a
    struct ``tokens``: the numbers of tokens, groups and links, a digest of the groups,
    ``n_best`` (links whose pair is the most frequent one of its B id, ties included) and
    ``count_sum`` (the frequencies of the pairs of all links, summed).  The second is the
    dictionary: ``a``, ``b``, ``links`` (how often the ids are linked in all texts) and
    ``best``.

    A space is put before each text, as SentencePiece does.  Null and empty texts, and
    texts that either tokenizer changes, have no tokens: zeros and an empty digest.
    Repeated rows are rows of their own.
    """
    others = [name for name in documents.columns if name != text]
    found = per_text(lambda value: align(value, ranks, model), ALIGNED)(text)
    aligned = store(
        documents.select(F.struct(*others).alias("row"), found.alias("t"))
        .select("row", "t.*")
        .withColumn("number", F.monotonically_increasing_id())
    )
    links = aligned.select("number", F.inline(F.arrays_zip("a", "b", "times")))
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("links"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    dictionary = store(counts.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best")))
    known = F.broadcast(dictionary) if dictionary.count() <= MAX_BROADCAST_PAIRS else dictionary
    sums = (
        links.join(known, ["a", "b"])
        .groupBy("number")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("links")).alias("count_sum"),
        )
    )
    fields = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    totals = (F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_best", "count_sum"))
    joined = aligned.select("row", "number", *fields).join(sums, "number", "left")
    return joined.select("row.*", F.struct(*fields, *totals).alias("tokens")), dictionary


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of the two public vocabularies line up in each document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    aligned, _ = align_tokenizers(documents, os.path.join(tokenizers, RANKS), os.path.join(tokenizers, pieces.MODEL))
    return aligned.select("doc_id", "tokens.*")
