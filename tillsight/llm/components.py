"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the least neighbour of ``a``, itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), named by its least node.

    Nodes hang themselves on ever smaller neighbours until each hangs on the least of
    its component; the number of rounds grows with the logarithm of the longest path.
    Every round is written down, so its lineage ends there.  Loops and repeated edges
    do no harm.
    """
    current = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _with_least(larger).select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("e")).select(F.col("e.b").alias("a"), F.col("e.least").alias("b"))
        current = materialize(smaller.where("a != b").distinct(), "edges")
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
