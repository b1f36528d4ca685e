"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol.llm.partitioning import Workspace, salted_join


def _find_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("parent")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _find_parents(edges, "low"), "low", "high", "left")
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _find_parents(edges, "high"), "high", "low")
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def with_component(nodes: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to a table of ``node`` ids.

    ``raw_edges`` has the columns ``node`` and ``other``. Edges are undirected, and self-loops,
    duplicates and edges with a null endpoint are ignored. No step increases the number of edges.
    """
    endpoints = F.greatest("node", "other").alias("high"), F.least(
        "node", "other"
    ).alias("low")
    workspace = Workspace()
    edges = workspace.saved(
        raw_edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = workspace.concluded(_small_star(workspace.saved(_large_star(edges))))
    roots = edges.select(
        F.col("high").alias("node"), F.col("low").alias("component_id")
    )
    return nodes.join(roots, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "node")
    )
