"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least, when

from buyerlens.sources.workspace import checkpoint, checkpoint_with_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the smallest node in its component as ``label``.

    ``edges`` has columns ``a`` and ``b``. Neighbours are aggregated, never collected into a list,
    so node degree is unbounded. Both sides of every join are checkpointed, which lets Spark split
    the skewed partitions of high-degree nodes across tasks. The number of iterations is
    logarithmic in practice.
    """
    high, low = col("high"), col("low")
    oriented = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    oriented = oriented.filter(high > low)
    while True:
        oriented = checkpoint(oriented)
        adjacency = oriented.toDF("node", "other").union(oriented.select(low, high))
        nodes, stats = checkpoint_with_aggregates(
            adjacency.groupBy("node").agg(
                least("node", F.min("other")).alias("label"),
                F.max("other").alias("largest"),
            ),
            n_unsettled=count_if(expr("label < node AND label < largest")),
        )
        if not stats["n_unsettled"]:
            return nodes.select("node", "label")

        large_star = oriented.join(nodes.withColumnRenamed("node", "low"), "low")
        large_star = checkpoint(large_star.select(high, col("label").alias("low")))
        minima = checkpoint(large_star.groupBy(high).agg(F.min(low).alias("least")))
        new_high = when(low == col("least"), high).otherwise(low)
        oriented = (
            large_star.join(minima, "high")
            .select(new_high, "least")
            .toDF("high", "low")
            .distinct()
        )
