"""Propagate skips through the manifest's dependency graph, which may be deep or cyclic.

Runs are independent and bounded by the manifest size, so each run is aggregated into one row and
traversed with a breadth-first search (BFS). The number of shuffles does not grow with graph depth.
Datasets are indexed by node id, so each step follows only the frontier's outgoing edges. Beyond those
edges, the cost of a search is its depth times the number of multi-parent datasets it reaches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import FILE_KEY
from gatehouse.functions.columns import typed_literal, string_array
from gatehouse.sources.manifest import Manifest

_BFS_STATE_TYPE = (
    "STRUCT<front: ARRAY<INT>, seen: ARRAY<INT>, waves: ARRAY<ARRAY<INT>>>"
)


def propagate_skips(
    runs: DataFrame, usable_files: DataFrame, manifest: Manifest
) -> DataFrame:
    """Return status and skip_depth (distance to the nearest rejected dataset) per run and manifest dataset.

    A dataset without a row in `usable_files` (run_id, dataset) is REJECTED; its direct and
    transitive dependants are SKIPPED.
    """
    graph = _DependencyGraph([entry.dataset for entry in manifest], manifest)
    levels = F.col("waves")
    nodes = F.collect_set("node")
    files = graph.numbered(usable_files.select(*FILE_KEY))
    usable_by_run = files.groupBy("run_id").agg(
        nodes.alias("usable"), graph.flags(nodes).alias("is_usable")
    )
    rejected_nodes = F.coalesce(F.array_except(graph.nodes, "usable"), graph.nodes)
    # Unreached nodes are prepended to the BFS levels, at position zero.
    unreached_nodes = F.array_except(graph.nodes, F.flatten(levels))
    depth = F.when(F.col("place") > 0, F.col("place") - 1)
    status = (
        F.when(depth == 0, "REJECTED").when(depth > 0, "SKIPPED").otherwise("VALID")
    )
    return (
        runs.join(usable_by_run, "run_id", "left")
        .withColumn("waves", graph.waves(rejected_nodes, F.col("is_usable")))
        .select(
            "run_id",
            F.posexplode(F.array_prepend(levels, unreached_nodes)).alias(
                "place", "wave"
            ),
        )
        .withColumn("dataset", F.explode(F.transform("wave", graph.name)))
        .select(*FILE_KEY, status.alias("status"), depth.alias("skip_depth"))
    )


def find_root_causes(statuses: DataFrame, manifest: Manifest) -> DataFrame:
    """For each SKIPPED dataset in a run, find the REJECTED ancestors reachable through skipped datasets only.

    `statuses` has one row per run_id and dataset. A skip without a cause has null root_cause and hops.
    """
    graph = _DependencyGraph(
        [name for entry in manifest for name in (entry.dataset, *entry.depends_on)],
        manifest,
    )
    node, status = F.col("node"), F.col("status")
    levels = graph.waves(F.array("root"), F.col("is_skipped"))
    root_causes = (
        graph.numbered(statuses.select(*FILE_KEY, status))
        .groupBy("run_id")
        .agg(
            F.collect_set(F.when(status == "REJECTED", node)).alias("rejected"),
            graph.flags(F.collect_set(F.when(status == "SKIPPED", node))).alias(
                "is_skipped"
            ),
        )
        .select("run_id", "is_skipped", F.explode("rejected").alias("root"))
        .select(
            "run_id",
            graph.name(F.col("root")).alias("root_cause"),
            F.posexplode(levels).alias("hops", "wave"),
        )
        .where("hops > 0")
        .withColumn("dataset", F.explode(F.transform("wave", graph.name)))
    )
    return (
        statuses.where(status == "SKIPPED")
        .join(root_causes, FILE_KEY, "left")
        .select(*FILE_KEY, "root_cause", "hops")
    )


class _DependencyGraph:
    """A graph of datasets with zero-based node ids and their manifest edges, stored as query plan literals."""

    def __init__(self, dataset_names: Sequence[str], manifest: Manifest) -> None:
        node_ids = {
            name: node for node, name in enumerate(dict.fromkeys(dataset_names))
        }
        dependants: list[list[int]] = [[] for _ in node_ids]
        for entry in manifest:
            for parent in node_ids.keys() & entry.depends_on:
                dependants[node_ids[parent]].append(node_ids[entry.dataset])
        self.nodes = typed_literal(list(node_ids.values()), "ARRAY<INT>")
        self._names = string_array(node_ids)
        self._dependants = typed_literal(dependants, "ARRAY<ARRAY<INT>>")
        in_degree = Counter(node for nodes in dependants for node in nodes)
        self._is_junction = typed_literal(
            [in_degree[node] > 1 for node in node_ids.values()], "ARRAY<BOOLEAN>"
        )
        self._size = len(node_ids)

    def name(self, node: Column) -> Column:
        return self._names[node]

    def numbered(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `dataset` is in the graph, with its `node` id added.

        The lookup is safe to broadcast because the manifest size is validated on read.
        """
        node_ids = df.sparkSession.range(1, numPartitions=1).select(
            F.posexplode(self._names).alias("node", "dataset")
        )
        return df.join(F.broadcast(node_ids), "dataset")

    def flags(self, selected: Column) -> Column:
        """Return a boolean mask of the `selected` nodes, indexed by node id.

        Each flag is packed into the lowest bit, below the node id, so that sorting puts the flags in node order.
        """
        unselected = F.array_except(self.nodes, selected)
        packed = F.concat(
            F.transform(selected, lambda node: 2 * node + 1),
            F.transform(unselected, lambda node: 2 * node),
        )
        return F.transform(F.sort_array(packed), lambda value: value % 2 == 1)

    def waves(self, sources: Column, is_traversable: Column) -> Column:
        """Return the BFS levels: an array whose element n lists the nodes n hops downstream of `sources`.

        `is_traversable` is a `flags` mask of the nodes that may be visited and must exclude the sources. Only
        nodes with multiple parents can therefore be reached twice, so only those are tracked as visited.
        """
        iterations = F.sequence(F.lit(0), F.lit(math.isqrt(self._size)))

        def make_state(frontier: Column, visited: Column, levels: Column) -> Column:
            return F.struct(frontier, visited, levels).cast(_BFS_STATE_TYPE)

        def expand_frontier(state: Column) -> Column:
            visited = F.concat(
                state.seen, F.filter(state.front, lambda node: self._is_junction[node])
            )
            successors = F.flatten(
                F.transform(state.front, lambda node: self._dependants[node])
            )
            frontier = F.array_except(
                F.filter(successors, lambda node: is_traversable[node]), visited
            )
            return make_state(
                frontier, visited, F.array_append(state.waves, state.front)
            )

        def repeat_step(step: Callable[[Column], Column]) -> Callable[[Column], Column]:
            def step_unless_done(state: Column, _: Column) -> Column:
                return F.when(F.array_size(state.front) > 0, step(state)).otherwise(
                    state
                )

            # Each fold accumulates its own levels and appends them once, to avoid copying all earlier levels per step.
            return lambda initial: F.aggregate(
                iterations,
                make_state(initial.front, initial.seen, F.array()),
                step_unless_done,
                lambda final: make_state(
                    final.front, final.seen, F.concat(initial.waves, final.waves)
                ),
            )

        # F.aggregate cannot exit early. Nesting two allows one step per node with only O(sqrt(n)) no-op iterations.
        return repeat_step(repeat_step(expand_frontier))(
            make_state(sources, F.array(), F.array())
        ).waves
