"""Group products by the connected components of the similarity graph.

Uses alternating large-star and small-star steps (Kiveris et al., 2014). A chain of ``n`` products
takes on the order of ``log n`` iterations, and no step increases the edge count. Each product's
minimum neighbour is aggregated and joined back, so the edges of a high-degree node are never
collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.similar_lists import flatten
from shelfrank.settings import SIMILARITY_THRESHOLD
from shelfrank.sources.scratch import IterationScope, materialize


def find_product_groups(
    similarity_lists: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``product_id, group_id, group_size`` for every product in the similarity lists.

    Two products are connected if either lists the other with a similarity above the threshold.
    ``group_id`` is the minimum product id in the group.
    """
    pairs = materialize(flatten(similarity_lists))
    products = (
        similarity_lists.select("product_id").union(pairs.select("other_id")).distinct()
    )
    edges = pairs.where(F.col("sim") > threshold).select("product_id", "other_id")
    roots = find_connected_components(edges).toDF("product_id", "root")
    members = products.join(roots, "product_id", "left").select(
        "product_id", F.coalesce("root", "product_id").alias("group_id")
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).count()
    return lookup_join(members, non_root_counts, "group_id", "left").select(
        "product_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node id (``high``) to the minimum id in its component (``low``).

    The input holds undirected edges as two id columns. A component's minimum id has no output row.
    """
    endpoints = F.greatest(*input_edges.columns).alias("high"), F.least(
        *input_edges.columns
    ).alias("low")
    scope = IterationScope(input_edges.sparkSession)
    with scope.step():
        edges = materialize(
            input_edges.select(*endpoints)
            .where(F.col("high") != F.col("low"))
            .distinct()
        )
    while not _is_star_forest(edges):
        with scope.step():
            edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_node = edges.unpivot([], ["high", "low"], "end", "id").groupBy("id")
    degrees = by_node.agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("is_high")
    )
    return degrees.where(F.col("is_high") & (F.col("edges") > 1)).isEmpty()
