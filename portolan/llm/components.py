"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Returns ``node`` and
    ``component``.  Every pass hands the smallest known label to all neighbours and
    then follows the label one step, so that long chains shrink quickly.  Links and
    labels stay in tables; each pass is checkpointed.
    """
    both = materialize(links.union(links.select("b", "a")).toDF("node", "near").distinct())
    labels = materialize(both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")))
    while True:
        passed = (
            both.join(labels.toDF("near", "label"), "near").groupBy("node").agg(F.min("label").alias("label"))
        )
        lower = labels.join(passed, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "label").alias("label")
        )
        labels = materialize(
            lower.join(labels.toDF("label", "further"), "label").select(
                "node", "before", F.least("label", "further").alias("component")
            )
        )
        done = labels.filter("component != before").isEmpty()
        labels = labels.select("node", "component")
        if done:
            return labels
