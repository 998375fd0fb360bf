"""Expected visit cost model, used to detect anomalous claims that pass the fixed metric rules.

The model predicts the markup, log(claim / base amount). Each encounter class has a linear regression
on log visit duration, and each combination of class, code and payer has an offset from that line.
All parameters are fitted from sufficient statistics aggregated in one pass over the training rows,
and small groups are shrunk towards the global estimates.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gatehouse.datasets import ENCOUNTER_CLASSES
from gatehouse.functions.columns import typed_literal, sums
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.shaping import filter_without_pushdown
from gatehouse.scaling.storage import materialize

# Shrinkage strengths: the weight of the global estimate against a group's rows, in pseudo-observations.
_CLASS_PRIOR = 10.0
_OFFSET_PRIOR = 40.0
_SLOPE_PRIOR = 2.0

# Visit duration is clipped to within a factor of e^2 of the typical duration for its class.
_MAX_STRETCH = 2.0

_OTHER_CLASS = "other"
_CELL_KEY = ["kind", "encounter_code", "payer_key"]
_SUMS = {
    "visits": "count(*)",
    "markups": "sum(markup)",
    "timed": "count(length)",
    "timed_markups": "sum(nvl2(length, markup, 0))",
    "lengths": "sum(coalesce(length, 0))",
    "squares": "sum(coalesce(length * length, 0))",
    "products": "sum(coalesce(length * markup, 0))",
}


class RegressionLine(NamedTuple):
    """markup = level + slope * (log duration - centre)"""

    level: float
    slope: float = 0.0
    centre: float = 0.0


@dataclass(frozen=True)
class ClaimModel:
    """A fitted model: `lines` has one entry per encounter class; `offsets` has one row per class, code and payer."""

    lines: dict[str, RegressionLine]
    offsets: DataFrame

    @classmethod
    def fit(cls, fact: DataFrame) -> ClaimModel | None:
        """Fit on fact rows with a positive base amount and claim; return None if there are none."""
        agg_exprs = (F.expr(aggregate).alias(name) for name, aggregate in _SUMS.items())
        cell_stats = materialize(
            _prepare_model_rows(fact).groupBy(*_CELL_KEY).agg(*agg_exprs)
        )
        # Collects at most one row per declared class, plus one for all other classes.
        class_stats = cell_stats.groupBy("kind").agg(*sums(_SUMS)).collect()
        if not class_stats:
            return None
        lines = _fit_lines(class_stats)
        residual_sum = F.expr(
            "markups - visits * line.level - line.slope * (lengths - timed * line.centre)"
        )
        offset = residual_sum / (F.col("visits") + _OFFSET_PRIOR)
        return cls(
            lines,
            cell_stats.withColumn("line", _lookup_class_line(lines)).select(
                *_CELL_KEY, offset.alias("shift")
            ),
        )

    def score(self, fact: DataFrame) -> DataFrame:
        """Return the eligible rows with `expected_claim`. A row's own claim and coverage are not used as features."""
        centred_log_duration = F.expr("coalesce(length - line.centre, 0)")
        clipped = F.least(
            F.greatest(centred_log_duration, F.lit(-_MAX_STRETCH)), F.lit(_MAX_STRETCH)
        )
        markup = (
            F.col("line.level")
            + F.col("line.slope") * clipped
            + F.coalesce("shift", F.lit(0))
        )
        return (
            join_lookup(_prepare_model_rows(fact), self.offsets, _CELL_KEY, "left")
            .withColumn("line", _lookup_class_line(self.lines))
            .select(
                *fact.columns,
                (F.col("base_encounter_cost") * F.exp(markup)).alias("expected_claim"),
            )
        )


def _prepare_model_rows(fact: DataFrame) -> DataFrame:
    """Filter to rows with a positive base amount and claim, and add the feature and target columns."""
    encounter_class = F.col("encounter_class")
    return filter_without_pushdown(
        fact, F.expr("base_encounter_cost > 0 AND total_claim_cost > 0")
    ).withColumns(
        {
            "kind": F.when(
                encounter_class.isin(*ENCOUNTER_CLASSES), encounter_class
            ).otherwise(_OTHER_CLASS),
            "markup": F.expr(
                "ln(double(total_claim_cost) / double(base_encounter_cost))"
            ),
            "length": F.expr("ln((stop_ts - start_ts) DIV INTERVAL '1' SECOND)"),
        }
    )


def _fit_lines(class_stats: list[Row]) -> dict[str, RegressionLine]:
    """Fit a least-squares line per class, shrunk towards the global mean markup and the pooled slope."""
    mean_x = {row.kind: row.lengths / max(row.timed, 1) for row in class_stats}
    ss_xx = {
        row.kind: row.squares - row.lengths * mean_x[row.kind] for row in class_stats
    }
    ss_xy = {
        row.kind: row.products - row.timed_markups * mean_x[row.kind]
        for row in class_stats
    }
    global_mean = sum(row.markups for row in class_stats) / sum(
        row.visits for row in class_stats
    )
    pooled_slope = sum(ss_xy.values()) / (sum(ss_xx.values()) + _SLOPE_PRIOR)

    lines = dict.fromkeys(
        [*ENCOUNTER_CLASSES, _OTHER_CLASS], RegressionLine(global_mean)
    )
    for row in class_stats:
        level = (row.markups + _CLASS_PRIOR * global_mean) / (row.visits + _CLASS_PRIOR)
        slope = (ss_xy[row.kind] + _SLOPE_PRIOR * pooled_slope) / (
            ss_xx[row.kind] + _SLOPE_PRIOR
        )
        lines[row.kind] = (
            RegressionLine(level, slope, mean_x[row.kind])
            if row.timed
            else RegressionLine(level)
        )
    return lines


def _lookup_class_line(lines: dict[str, RegressionLine]) -> Column:
    by_class = {
        encounter_class: line._asdict() for encounter_class, line in lines.items()
    }
    return typed_literal(
        by_class, "MAP<STRING, STRUCT<level DOUBLE, slope DOUBLE, centre DOUBLE>>"
    )[F.col("kind")]
