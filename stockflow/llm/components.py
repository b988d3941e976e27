"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import saved


def _toward_least(edges: DataFrame) -> DataFrame:
    """Give every edge (node, other) the least id around its node, itself included."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").withColumn("least", F.least("least", "node"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the least id around it."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    moved = _toward_least(both).where("other > node")
    return moved.select(F.col("other").alias("node"), F.col("least").alias("other"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them."""
    moved = _toward_least(edges)
    to_least = moved.select(F.explode(F.array("other", "node")).alias("node"), F.col("least").alias("other"))
    return to_least.where("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the least id it can reach.

    ``edges`` has two long columns; direction, repeats, self-links and nulls
    don't matter.  Returns ``node, component`` for each node that has a link
    to another, the least node of each component included.  Hubs of any degree
    are safe: the least neighbour is found by partial aggregation and joined
    back, and nothing is gathered per node.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"), (a == b).alias("same"))
    stars = saved(stars.where("not same").select("node", "other").distinct(), "links")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 40)))
    before = stars.agg(state).first()
    while before[0][0]:
        stars = saved(small_star(large_star(stars)), "stars")
        after = stars.agg(state).first()
        if after == before:
            break
        before = after
    return stars.select(F.explode(F.array("node", "other")).alias("node"), F.col("other").alias("component")).distinct()
