"""The file manifest: the files expected in every run and their dependencies."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, SparkSession

from gatehouse.datasets import DATASETS
from gatehouse.functions.columns import typed_literal
from gatehouse.scaling.storage import exists
from gatehouse.sources.tables import SCHEMAS, read_table, table_path

# The manifest is configuration that gets embedded in query plans, so its size is checked on read.
MAX_ENTRIES_SETTING = "spark.gatehouse.maxManifestEntries"
_DEFAULT_MAX_ENTRIES = "100000"


@dataclass(frozen=True)
class ExpectedFile:
    """A manifest entry. `file_pattern` supports `*` and `?` wildcards. `depends_on` lists direct upstream datasets."""

    dataset: str
    file_pattern: str
    depends_on: tuple[str, ...] = ()


Manifest = list[ExpectedFile]

# One entry per declared dataset, matching names such as `patients.csv` or `patients_2025-07-07.csv`.
DEFAULT_MANIFEST: Manifest = [
    ExpectedFile(
        dataset.name,
        f"{dataset.name}*.csv",
        tuple(parent.name for parent in dataset.depends_on),
    )
    for dataset in DATASETS
]


def read_manifest(spark: SparkSession, data_dir: str) -> Manifest:
    """Read the dataset_manifest table, falling back to `DEFAULT_MANIFEST` if it does not exist."""
    if not exists(spark, table_path(data_dir, "dataset_manifest")):
        return DEFAULT_MANIFEST
    max_entries = int(spark.conf.get(MAX_ENTRIES_SETTING, _DEFAULT_MAX_ENTRIES))
    entries = read_table(spark, data_dir, "dataset_manifest").take(max_entries + 1)
    if len(entries) > max_entries:
        raise ValueError(
            f"dataset_manifest declares more than {max_entries} datasets; see {MAX_ENTRIES_SETTING}"
        )
    return [
        ExpectedFile(
            dataset, pattern, tuple(name for name in depends_on if name is not None)
        )
        for dataset, pattern, depends_on in entries
    ]


def manifest_literal(manifest: Manifest) -> Column:
    """Return the manifest as an array literal of (dataset, file_pattern, depends_on) structs."""
    return typed_literal(
        [asdict(entry) for entry in manifest],
        f"ARRAY<STRUCT<{SCHEMAS['dataset_manifest']}>>",
    )
