"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.plans.joins import join_lookup
from citescope.plans.staging import stage


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` ID to nodes with a bigint `id`, given undirected edges between IDs `a` and `b`.

    Each iteration merges every node into its smallest lower-ID neighbour. IDs are hashed first, so that even a path
    graph shrinks by a constant fraction per iteration and the number of iterations is logarithmic in its length.
    """
    # xxhash64 is one-to-one on a single bigint, so hashed node IDs never collide.
    edges = _normalize_edges(
        edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    )
    id_mappings = []
    while not edges.isEmpty():
        id_mapping = stage(
            edges.groupBy(F.col("b").alias("source")).agg(F.min("a").alias("target"))
        )
        id_mappings.append(id_mapping)
        edges = _normalize_edges(
            _remap_ids(_remap_ids(edges, "a", id_mapping), "b", id_mapping)
        )

    # Later mappings are smaller, so compose them from last to first.
    labelled_nodes = nodes.withColumn("component", F.xxhash64("id"))
    if not id_mappings:
        return labelled_nodes
    composed_mapping = id_mappings.pop()
    for id_mapping in reversed(id_mappings):
        unmatched_df = composed_mapping.join(id_mapping, "source", "left_anti")
        composed_mapping = stage(
            _remap_ids(id_mapping, "target", composed_mapping).unionByName(unmatched_df)
        )
    return _remap_ids(labelled_nodes, "component", composed_mapping)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that `a` < `b`, and drop duplicates and self-loops."""
    oriented_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(oriented_edges.filter(F.col("a") != F.col("b")).distinct())


def _remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    lookup = id_mapping.select(
        F.col("source").alias(column), F.col("target").alias("_moved")
    )
    return (
        join_lookup(df, lookup, [column])
        .withColumn(column, F.coalesce("_moved", column))
        .drop("_moved")
    )
