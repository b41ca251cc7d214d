"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from aftertaste.operators.joins import lookup_join
from aftertaste.workspace import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``edges`` (a, b).

    The root is the smallest node in the component. Each iteration hooks every node to its smallest
    neighbour and contracts the resulting trees, converging in a logarithmic number of iterations.
    """
    edges = store(_canonicalize_edges(edges))
    roots = None
    while roots is None or not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        trees = _compress_paths(store(parents), store)
        roots = trees if roots is None else store(compose_root_mappings(roots, trees))
        edges = store(
            _canonicalize_edges(
                relabel_with_roots(relabel_with_roots(edges, "a", trees), "b", trees)
            )
        )
    return roots


def compose_root_mappings(previous_roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Compose two root mappings, where nodes in ``new_roots`` were roots in ``previous_roots``."""
    return relabel_with_roots(previous_roots, "root", new_roots).unionByName(new_roots)


def relabel_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root."""
    joined = lookup_join(
        df, roots.select("node", "root").toDF(node_col, "_root"), [node_col], "left"
    )
    return joined.withColumn(node_col, coalesce("_root", node_col)).select(*df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _compress_paths(trees: DataFrame, store: Store) -> DataFrame:
    """Halve the tree depth by pointer jumping until every node points to a root."""
    while True:
        compressed = store(
            relabel_with_roots(trees.withColumn("parent", col("root")), "root", trees)
        )
        trees = compressed.drop("parent")
        if compressed.filter("parent != root").isEmpty():
            return trees
