"""Key uniqueness and referential integrity counts, computed without joins.

Parent and child keys are unioned and aggregated by value. Partial aggregation collapses duplicates
before the shuffle, so even a placeholder id that fills a third of a table does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.datasets import DATASETS, DATASETS_BY_NAME
from gatehouse.functions.columns import typed_literal
from gatehouse.functions.text import missing_as_null
from gatehouse.scaling.shaping import union_all
from gatehouse.sources.deliveries import DeliveredTables

# All declared foreign keys, keyed by `<child>.<column>`.
_DECLARED_FOREIGN_KEYS = {
    f"{child.name}.{key.column}": (child, key)
    for child in DATASETS
    for key in child.foreign_keys
}

# The only columns that `count_orphan_keys` reads.
JOIN_KEY_COLUMNS = sorted(
    {"id", *(key.column for _, key in _DECLARED_FOREIGN_KEYS.values())}
)


def select_parent_keys(
    df: DataFrame, fk_name: str, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the referenced (parent) side of a foreign key as input to `compute_key_stats`."""
    return _select_key_values(df, fk_name, column, group_cols, is_parent=True)


def select_child_keys(
    df: DataFrame, fk_name: str, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the referencing (child) side of a foreign key as input to `compute_key_stats`."""
    return _select_key_values(df, fk_name, column, group_cols, is_parent=False)


def compute_key_stats(
    key_dfs: Iterable[DataFrame],
    group_cols: Sequence[str] = (),
    *,
    missing_is_null: bool = False,
) -> DataFrame:
    """Compute the counts used by all key checks, per `group_cols` and foreign key (link). Null keys never match.

    parent_rows, child_rows     total rows on each side
    parent_nulls, child_nulls   rows with a null key
    repeated_keys               non-null parent ids that occur more than once
    repeated_rows               parent rows with a duplicate id, treating nulls as equal
    orphan_rows, orphan_keys    row count and distinct count of non-null child keys with no parent
    """
    value = (
        missing_as_null(F.col("value")).alias("value") if missing_is_null else "value"
    )
    return (
        union_all(key_dfs)
        .groupBy(*group_cols, "link", value)
        .agg(
            F.expr("count_if(is_parent) AS parents"),
            F.expr("count_if(NOT is_parent) AS children"),
        )
        .groupBy(*group_cols, "link")
        .agg(
            F.expr("sum(parents) AS parent_rows"),
            F.expr("sum(IF(value IS NULL, parents, 0)) AS parent_nulls"),
            F.expr("count_if(value IS NOT NULL AND parents > 1) AS repeated_keys"),
            F.expr("sum(IF(parents > 1, parents, 0)) AS repeated_rows"),
            F.expr("sum(children) AS child_rows"),
            F.expr("sum(IF(value IS NULL, children, 0)) AS child_nulls"),
            F.expr(
                "sum(IF(value IS NOT NULL AND parents = 0, children, 0)) AS orphan_rows"
            ),
            F.expr("count_if(value IS NOT NULL AND parents = 0) AS orphan_keys"),
        )
    )


def count_orphan_keys(delivered: DeliveredTables) -> DataFrame:
    """Count values with no match in the same run's parent file, per run and declared foreign key.

    A missing value also counts as an orphan, unless the key is optional, in which case the row is not checked.
    """
    key_dfs, fk_metadata = [], {}
    for fk_name, (child, key) in _DECLARED_FOREIGN_KEYS.items():
        key_dfs.append(
            select_parent_keys(
                delivered.tables[DATASETS_BY_NAME[key.parent]],
                fk_name,
                "id",
                ["run_id"],
            )
        )
        key_dfs.append(
            select_child_keys(delivered.tables[child], fk_name, key.column, ["run_id"])
        )
        fk_metadata[fk_name] = {
            "child": child.name,
            "column": key.column,
            "parent": key.parent,
            "optional": key.optional,
        }
    fk_lookup = typed_literal(
        fk_metadata,
        "MAP<STRING, STRUCT<child STRING, column STRING, parent STRING, optional BOOLEAN>>",
    )
    return (
        compute_key_stats(key_dfs, ["run_id"], missing_is_null=True)
        .withColumn("link", fk_lookup[F.col("link")])
        .selectExpr(
            "run_id",
            "link.child",
            "link.column AS column_name",
            "link.parent",
            "parent_rows",
            "child_rows",
            "child_rows - IF(link.optional, child_nulls, 0) AS checked_rows",
            "orphan_rows + IF(link.optional, 0, child_nulls) AS orphan_rows",
            "orphan_keys",
        )
    )


def _select_key_values(
    df: DataFrame, fk_name: str, column: str, group_cols: Sequence[str], is_parent: bool
) -> DataFrame:
    return df.select(*group_cols, F.lit(fk_name), column, F.lit(is_parent)).toDF(
        *group_cols, "link", "value", "is_parent"
    )
