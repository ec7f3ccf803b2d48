"""Connected components of a graph by alternating large-star and small-star.

Both steps keep the components and pull every node towards the smallest id it
can see; after a number of rounds that grows with the logarithm of the longest
path, each node hangs directly from the smallest id of its component.  A node's
neighbours are never gathered in one place: their minimum is an aggregate, and
joining it back splits where a node has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.llm.storage import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every neighbour larger than a node from the node's least neighbour."""
    both = edges.union(edges.select("least", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("node"), "least").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours from the least of them."""
    down = edges.select(F.greatest("node", "least").alias("node"), F.least("node", "least").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    moved = down.join(least, "node").select(F.col("other").alias("node"), "least")
    return moved.union(least).where(F.col("node") != F.col("least")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the two-column table ``edges``.

    ``component`` is the smallest node that can be reached.  The smallest node
    itself has no row, nor has a node that only links to itself.  Rows with a
    null are skipped; repeated edges and either direction make no difference.
    """
    a, b = edges.columns
    edges = written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select("node", F.col("least").alias("component"))
        state = now
        edges = written(_small_star(_large_star(edges)), "edges")
