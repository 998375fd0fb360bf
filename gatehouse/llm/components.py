"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tasks import choose_partition_count
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.storage import materialize

_EDGES_PER_TASK = 2_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `component_id`, the smallest id in its connected component.

    `input_edges` must be a materialized table of two id columns. The smallest id in each component is
    omitted from the output. Both steps use a per-node minimum and a salted join, so the neighbours of a
    high-degree node are never collected and the edge count never grows.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("parent"),
    )
    edges = edges.where(node != parent)
    num_partitions = choose_partition_count(
        input_edges.sparkSession, input_edges.count(), _EDGES_PER_TASK
    )

    def compute_parent_bounds(df: DataFrame) -> DataFrame:
        bounds = df.groupBy(node).agg(
            F.min(parent).alias("lowest"), F.max(parent).alias("highest")
        )
        return materialize(bounds.coalesce(num_partitions))

    while True:
        # Large-star: redirect each edge from its parent to that parent's smallest neighbour, if smaller.
        parent_bounds = compute_parent_bounds(edges)
        large_star = join_lookup(
            edges,
            parent_bounds.select(node.alias("parent"), min_parent),
            ["parent"],
            "left",
        )
        large_star = large_star.select(
            node,
            F.coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        large_star = materialize(large_star.coalesce(num_partitions))
        if (
            large_star.where("moved")
            .select(node)
            .union(parent_bounds.where("lowest < highest").select(node))
            .isEmpty()
        ):
            return parent_bounds.select(
                node.alias("doc_id"), min_parent.alias("component_id")
            )

        # Small-star: connect each node and its other parents to its smallest parent.
        small_star = join_lookup(
            large_star, compute_parent_bounds(large_star), ["node"]
        )
        small_star = small_star.select(
            F.when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
        )
        edges = materialize(small_star.distinct().coalesce(num_partitions))
