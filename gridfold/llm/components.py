"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from gridfold.llm.hot_keys import LookupTable
from gridfold.runtime import materialize_with_metrics


def find_component_roots(edges: DataFrame) -> LookupTable:
    """Map each ``node`` to its root, the smallest node in its component, as ``parent``. Roots have no entry.

    Each edge must point from ``node`` to a smaller ``parent``. In each iteration, every node takes its smallest
    neighbor as its parent and shortcuts to its grandparent, and all other edges move to the parents of their endpoints
    (Liu and Tarjan, 2019). Each iteration halves path lengths, and the loop ends when every component is a star.
    """
    src, dst = col("node"), col("parent")
    src_parent = col("own.parent")
    dst_parent = coalesce("others.parent", dst)
    while True:
        parents = LookupTable(
            edges.groupBy("node").agg(F.min("parent").alias("parent")), "node"
        )
        joined = parents.join(
            parents.join(edges, src, "own", spread_by=dst), dst, "others", spread_by=src
        )
        new_src = when(dst == src_parent, src).otherwise(src_parent)
        new_edges = joined.groupBy(
            greatest(new_src, dst_parent).alias("node"),
            least(new_src, dst_parent).alias("parent"),
        ).agg(F.max((dst != src_parent) | (dst != dst_parent)).alias("has_moved"))
        new_edges, metrics = materialize_with_metrics(
            new_edges, any_moved=F.max("has_moved")
        )
        if not metrics["any_moved"]:
            return parents
        edges = new_edges.filter(src != dst).drop("has_moved")
