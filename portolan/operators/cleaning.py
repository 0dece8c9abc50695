"""Row-level cleaning operators: deterministic dedup, code decoding, aliasing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.session import broadcast_if_small, materialize

LOOKUP_MAX_ROWS = 1_000_000
"""Largest code book or alias list that is broadcast; beyond it joins shuffle."""


def ascending_nulls_last(cols: Iterable[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial group limit before
    the shuffle: each map task keeps one row per key, so a key repeated across a
    large share of the rows shrinks to one row per task before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def unique_codebook(codes: DataFrame) -> DataFrame:
    """One label per ``(code_set, code)``.  Copies collapse; should a key ever carry
    two labels, the smallest wins, so decoding can never multiply rows."""
    return codes.groupBy("code_set", "code").agg(F.min("label").alias("label"))


def unique_aliases(aliases: DataFrame) -> DataFrame:
    """One canonical name per variant (smallest on conflict), for the same reason."""
    return aliases.groupBy("variant").agg(F.min("canonical").alias("canonical"))


def lookup_key(code_set: Column, code: Column) -> Column:
    """One string key for a (code set, code) pair; NULL when the code is NULL."""
    return F.concat(code_set, F.lit("\u0000"), code)


def prepare_codebook(codes: DataFrame) -> DataFrame:
    """The code book keyed by (code set, code) with one label per key, checkpointed
    and marked for broadcast when its checked size allows.  Prepare once; every
    decode join then reuses the same broadcast."""
    book = unique_codebook(codes).select(
        lookup_key(F.col("code_set"), F.col("code")).alias("_book_key"), F.col("label").alias("_book_label")
    )
    return broadcast_if_small(materialize(book), LOOKUP_MAX_ROWS)


def prepare_aliases(aliases: DataFrame) -> DataFrame:
    """The alias list with one canonical name per variant, checkpointed and marked
    for broadcast when its checked size allows (prepare once, reuse everywhere)."""
    return broadcast_if_small(materialize(unique_aliases(aliases)), LOOKUP_MAX_ROWS)


def decode_codes(
    df: DataFrame,
    codebook: DataFrame,
    keys: dict[str, Column],
    default: str = "UNKNOWN",
) -> DataFrame:
    """Replace each coded column with its label.

    ``keys`` maps a column name (also its code set) to the expression giving its
    lookup key.  A NULL or unmatched key gives ``default``; the row count never
    changes.  ``codebook`` comes from ``prepare_codebook``: one broadcast
    (after a size check) serves every column, so the large side is never
    shuffled and hot codes cause no skew.
    """
    out = df.select("*", *[lookup_key(F.lit(c), key).alias(f"_key_{c}") for c, key in keys.items()])
    for column in keys:
        book = codebook.select(
            F.col("_book_key").alias(f"_code_{column}"), F.col("_book_label").alias(f"_label_{column}")
        )
        out = out.join(book, F.col(f"_key_{column}") == F.col(f"_code_{column}"), "left")
    return out.select(
        *[
            F.coalesce(F.col(f"_label_{c}"), F.lit(default)).alias(c) if c in keys else F.col(c)
            for c in df.columns
        ]
    )


def apply_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace a name equal to an alias variant by its canonical name, once.

    Aliases do not chain: a canonical name that is itself a variant is kept.
    Unlisted names pass through unchanged.  ``aliases`` comes from
    ``prepare_aliases``.
    """
    book = aliases.select(
        F.col("variant").alias("_variant"), F.col("canonical").alias("_canonical")
    )
    return (
        df.join(book, F.col(column) == F.col("_variant"), "left")
        .withColumn(column, F.coalesce(F.col("_canonical"), F.col(column)))
        .drop("_variant", "_canonical")
    )
