"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node of ``edges``
    (``a``, ``b``).  Each round, nodes take the smallest label among their neighbours
    and then that label's own label, so long chains shorten by half.  Labels are written
    to the shared folder each round; the driver sees only the number of changes."""
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")),
                    "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = lower.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = stored(lower.join(jump, "component", "left").select(
            "id", "before", F.coalesce("next", "component").alias("component")), "labels")
        labels = moved.drop("before")
        if moved.where(F.col("before") != F.col("component")).isEmpty():
            return labels
