"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from gondola.operators.joins import join_aggregates
from gondola.session import checkpoint_frame


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Expects (node, parent) edges with parent < node, and returns one row per connected node,
    excluding roots. Each step only computes minima, which are partially aggregated before the
    shuffle, so nodes can have arbitrarily high degree.
    """
    edges = checkpoint_frame(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_frame(_small_star(_large_star(edges)).distinct())
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_aggregates(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    parent = col("parent")
    min_parent = col("least")
    child = when(parent == min_parent, col("node")).otherwise(parent)
    return join_aggregates(edges, _get_min_parents(edges), ["node"]).select(
        child.alias("node"), min_parent.alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    nodes = edges.select(posexplode(array("parent", "node")).alias("is_child", "id"))
    counts = nodes.groupBy("id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("ends")
    )
    return counts.filter("parents > 0 and ends > 1").count() == 0
