"""Connected components of a large undirected graph, as iterated DataFrame joins.

Every round first links each node's larger neighbours to its smallest one,
then does the same among the smaller neighbours. Long chains fold up to half
their length at a time wherever their small ids lie, and the edges end as one
star around the smallest node of each component. Only minima are gathered per
node (combined map-side), so a node with many neighbours costs no more memory
than any other. Edges are checkpointed each round, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.ranking import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a neighbour in ``edges(src, dst)``; component = smallest node id."""
    checkpoint_dir(edges.sparkSession)
    ordered = edges.where(F.col("src") != F.col("dst")) \
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = ordered.union(ordered.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        ordered = larger.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(smallest).distinct().checkpoint()
        # Stars no longer change: compare the edge sets by count and an order-free hash.
        state = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(ordered.select("b", "b").distinct())
