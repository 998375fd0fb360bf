"""Test dependency graph traversals against iterative reference implementations on random graphs with cycles."""

from collections import Counter
from random import Random

import pytest

from gatehouse.operators.cascade import find_root_causes, propagate_skips
from gatehouse.sources.manifest import ExpectedFile
from tests.support import bag, create_df

_STATUS_SCHEMA = "run_id STRING, dataset STRING, status STRING"


def make_random_graph(seed):
    rng = Random(seed)
    names = [f"d{i}" for i in range(12)]
    parents = [*names, "unlisted"]
    return [
        ExpectedFile(name, "*", tuple(rng.choices(parents, k=rng.randrange(3))))
        for name in names
    ]


LONG_CHAIN = [ExpectedFile(f"d{i}", "*", (f"d{i - 1}",)) for i in range(150)]
GRAPHS = {
    "sparse": make_random_graph(1),
    "cyclic": make_random_graph(5),
    "deep": LONG_CHAIN,
    "empty": [],
}


def compute_shortest_distances(sources, manifest, traversable):
    """Return each reachable dataset's distance from the nearest source by relaxing edges until convergence."""
    distances = dict.fromkeys(sources, 0)
    changed = True
    while changed:
        changed = False
        for entry in manifest:
            min_distance = min(
                (distances[name] + 1 for name in entry.depends_on if name in distances),
                default=None,
            )
            if (
                entry.dataset in traversable
                and min_distance
                and min_distance < distances.get(entry.dataset, min_distance + 1)
            ):
                distances[entry.dataset], changed = min_distance, True
    return distances


@pytest.mark.parametrize("manifest", GRAPHS.values(), ids=GRAPHS)
def test_skips_propagate_transitively(spark, manifest):
    rng = Random(0)
    names = [entry.dataset for entry in manifest]
    usable_by_run = {
        f"run {i}": {name for name in names if rng.random() < 0.85} for i in range(20)
    }
    usable_by_run |= {"nothing came": set(), "first is absent": set(names[1:])}
    expected = Counter()
    for run_id, present in usable_by_run.items():
        distances = compute_shortest_distances(set(names) - present, manifest, present)
        for name in names:
            expected[
                run_id,
                name,
                {None: "VALID", 0: "REJECTED"}.get(distances.get(name), "SKIPPED"),
                distances.get(name),
            ] += 1

    runs_df = create_df(
        spark, "run_id STRING", [{"run_id": run_id} for run_id in usable_by_run]
    )
    file_rows = [
        {"run_id": run_id, "dataset": name}
        for run_id, present in usable_by_run.items()
        for name in present
    ]

    assert (
        bag(
            propagate_skips(
                runs_df, create_df(spark, _STATUS_SCHEMA, file_rows), manifest
            )
        )
        == expected
    )


@pytest.mark.parametrize("manifest", GRAPHS.values(), ids=GRAPHS)
def test_root_cause_search_traverses_only_skipped_datasets(spark, manifest):
    rng = Random(0)
    names = [*(entry.dataset for entry in manifest), "unlisted"]
    status_choices = ["SKIPPED", "SKIPPED", "SKIPPED", "REJECTED", "VALID"]
    runs = {
        f"run {i}": {
            name: rng.choice(status_choices) for name in names if rng.random() < 0.9
        }
        for i in range(20)
    }
    runs["one cause"] = dict.fromkeys(names, "SKIPPED") | {names[0]: "REJECTED"}
    expected = Counter()
    for run_id, statuses in runs.items():
        skipped = {name for name, status in statuses.items() if status == "SKIPPED"}
        distances_by_root = {
            root: compute_shortest_distances([root], manifest, skipped)
            for root in statuses
            if statuses[root] == "REJECTED"
        }
        for name in skipped:
            causes = [
                (root, distances[name])
                for root, distances in distances_by_root.items()
                if name in distances
            ]
            expected.update(
                (run_id, name, *cause) for cause in causes or [(None, None)]
            )

    rows = [
        {"run_id": run_id, "dataset": name, "status": runs[run_id][name]}
        for run_id in runs
        for name in runs[run_id]
    ]

    assert (
        bag(find_root_causes(create_df(spark, _STATUS_SCHEMA, rows), manifest))
        == expected
    )


def test_scales_to_manifest_of_thirty_thousand_datasets(spark):
    """Traverse a 15-level binary tree whose entire fourth level is missing."""
    manifest = [ExpectedFile(f"d{i}", "*", (f"d{i // 2}",)) for i in range(1, 2**15)]
    files_df = (
        spark.range(1, 2**15)
        .where("id NOT BETWEEN 8 AND 15")
        .selectExpr("'run' AS run_id", "'d' || id AS dataset")
    )
    skipped_counts_by_depth = {(hops,): 8 * 2**hops for hops in range(1, 12)}

    statuses_df = propagate_skips(
        files_df.select("run_id").distinct(), files_df, manifest
    )

    assert (
        bag(statuses_df, "skip_depth")
        == {(None,): 7, (0,): 8} | skipped_counts_by_depth
    )
    assert (
        bag(find_root_causes(statuses_df, manifest), "hops") == skipped_counts_by_depth
    )


def test_scales_to_chain_of_fifty_thousand_datasets(spark):
    manifest = [ExpectedFile(f"d{i}", "*", (f"d{i - 1}",)) for i in range(50_000)]
    files_df = spark.range(1, 50_000).selectExpr(
        "'run' AS run_id", "'d' || id AS dataset"
    )
    expected_depths = {(f"d{i}", i): 1 for i in range(1, 50_000)}

    statuses_df = propagate_skips(
        files_df.select("run_id").distinct(), files_df, manifest
    )

    assert bag(statuses_df, "dataset", "skip_depth") == {("d0", 0): 1} | expected_depths
    assert (
        bag(find_root_causes(statuses_df, manifest), "dataset", "hops")
        == expected_depths
    )
