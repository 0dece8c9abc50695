"""Fixity audit of archive replicas: compare Merkle trees and descend only where they differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.session import materialize

FANOUT = 64
"""Nodes, or record offsets at the lowest level, that one node covers."""
LEVELS = 8


def merkle_tree(records: DataFrame, span: int = 1) -> list[DataFrame]:
    """The levels of one tree per archive, from records up to the roots.

    ``records`` has ``archive``, ``offset`` and ``payload``.  Level 0 holds a digest per
    offset; a node above covers ``FANOUT`` ranges of the level below, in offset order,
    and hashes their numbers and digests.  ``span`` is the width of the lowest range in
    offset units.  Null payloads count as empty.  Records that share an offset are
    hashed together, in order of their digests; records without an offset come first.
    """
    digest = F.sha2(F.coalesce("payload", F.lit("")).cast("binary"), 256)
    node = F.coalesce(F.expr(f"offset div {span}"), F.lit(-1)).cast("long")
    leaves = records.select("archive", node.alias("node"), "offset", digest.alias("digest"))
    # Equal digests at one offset are counted before they meet, so repeats don't pile up.
    counted = leaves.groupBy("archive", "node", "offset", "digest").count()
    part = F.concat_ws(":", "offset", "digest", "count")
    levels = [materialize(_joined(counted.select("archive", "node", part.alias("part"))))]
    for _ in range(LEVELS):
        below = levels[-1]
        part = F.concat_ws(":", F.lpad((F.col("node") + 1).cast("string"), 20, "0"), "digest")
        above = below.select("archive", F.floor(F.col("node") / FANOUT).alias("node"), part.alias("part"))
        levels.append(materialize(_joined(above)))
    return levels


def _joined(parts: DataFrame) -> DataFrame:
    together = F.array_join(F.sort_array(F.collect_list("part")), "\n")
    return parts.groupBy("archive", "node").agg(F.sha2(together, 256).alias("digest"))


def audit_replicas(left: DataFrame, right: DataFrame, span: int = 1) -> DataFrame:
    """The record ranges in which two replicas differ.

    Returns ``archive``, ``first_offset`` (null for records without one) and ``state``:
    ``changed``, or ``missing`` from the replica named.  Equal roots end the comparison
    of an archive; below, only children of differing nodes are compared.
    """
    differing = None
    for a, b in reversed(list(zip(merkle_tree(left, span), merkle_tree(right, span)))):
        if differing is not None:
            parents = differing.select(F.col("archive").alias("in_archive"), F.col("node").alias("parent"))
            within = F.col("archive").eqNullSafe(F.col("in_archive")) & (F.floor(F.col("node") / FANOUT) == F.col("parent"))
            a, b = a.join(parents, within, "left_semi"), b.join(parents, within, "left_semi")
        a, b = a.alias("a"), b.alias("b")
        same_node = F.col("a.archive").eqNullSafe(F.col("b.archive")) & (F.col("a.node") == F.col("b.node"))
        differing = materialize(
            a.join(b, same_node, "full")
            .filter(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
            .select(
                F.coalesce("a.archive", "b.archive").alias("archive"),
                F.coalesce("a.node", "b.node").alias("node"),
                F.when(F.col("a.digest").isNull(), "missing left")
                .when(F.col("b.digest").isNull(), "missing right")
                .otherwise("changed")
                .alias("state"),
            )
        )
    first = F.when(F.col("node") >= 0, F.col("node") * span)
    return differing.select("archive", first.alias("first_offset"), "state")
