"""Compute connected components of an edge list by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Neither step increases the edge count, and a node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, least, struct, when
from pyspark.sql.functions import col

from evenstep.llm.tables import with_group_totals
from evenstep.sources.files import WorkTables


def find_connected_components(edges: DataFrame, work_tables: WorkTables) -> DataFrame:
    """Materialize ``(node, root)`` for each non-root node; ``root`` is its component's minimum id.

    :param edges: ``(node, root)`` pairs of non-null ids, with ``root < node``.
    """
    current_edges = work_tables.store(edges.distinct())
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = work_tables.store(_small_star(_large_star(current_edges)))
        work_tables.release(previous_edges)
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node").alias("centre"), col("root").alias("neighbour"))
    reverse = struct(col("root").alias("centre"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, reverse)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    node_stats = by_node.agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return node_stats.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), "centre", "neighbour", least=(F.min, "neighbour")
    )
    return edges_with_min.filter(col("neighbour") > col("centre")).select(
        col("neighbour").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_totals(edges, "node", "root", least=(F.min, "root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges_with_min.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
