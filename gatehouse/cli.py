"""Command-line interface: each job is a subcommand, and its keyword-only parameters are the options.

    python -m gatehouse weekly_run --csv-dir drops --warehouse-dir warehouse --run-id 2025-07-07

Exit codes: 0 on success, 1 if the job failed, 2 if it completed but the data failed validation,
64 for a usage error.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, NoReturn

from pyspark.sql import DataFrame, SparkSession

from gatehouse.datasets import DATASET_NAMES
from gatehouse.intake import land_folder
from gatehouse.operators.checks import Policy
from gatehouse.operators.faults import ROW_FAULTS, STRATEGIES
from gatehouse.plans import (
    arrivals,
    assurance,
    batches,
    landing,
    monitoring,
    quality,
    reporting,
    streams,
    warehouse,
    weekly,
)
from gatehouse.scaling.storage import materialize, remove_scratch, new_scratch_path
from gatehouse.session import build_session

EXIT_RULES_FAILED = 2
EXIT_USAGE = 64

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        weekly,
        arrivals,
        landing,
        quality,
        warehouse,
        reporting,
        assurance,
        monitoring,
        batches,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}

# Predicates that select failed result rows, for the jobs that validate built data.
_FAILED_ROW_FILTERS = {
    "weekly_run": "NOT trusted",
    "weekly_run_expectations": "post_validation = 'FAILED'",
    "postvalidate_warehouse": "NOT trusted",
    "postvalidate_run_scoped": "NOT trusted",
    "postvalidate_raw_files": "NOT passed",
    "model_tests": "NOT passed",
    "phi_column_scan": "NOT passed",
    "audit_stored_warehouse": "NOT passed",
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "warehouse_dir": {
        "help": "the warehouse folder; without it, nothing that the job writes is kept"
    },
    "out_dir": {
        "help": "where the batch or the findings are written; without it, they are not kept"
    },
    "drop_dir": {
        "help": "a drop folder of CSV files, which are landed in the data folder"
    },
    "run_id": {"help": "work on this run only"},
    "new_run_id": {"help": "the run id of the copy"},
    "policy": {
        "type": Policy,
        "metavar": "{strict,expectation}",
        "help": "how the file rules are read",
    },
    "append": {
        "action": "store_true",
        "help": "add the rows to what their run holds instead of replacing it",
    },
    "as_gated": {
        "action": "store_true",
        "help": "trust the stored manifest; the files must not have changed since",
    },
    "as_built": {
        "action": "store_true",
        "help": "judge the stored marts instead of building them first",
    },
    "all_published": {
        "action": "store_true",
        "help": "scan reports and merged tables too",
    },
    "sla_minutes": {
        "type": int,
        "help": "minutes after the scheduled time until a file is late",
    },
    "weeks": {"type": int, "help": "how many of the latest weeks to keep"},
    "recent_runs": {"type": int, "help": "how many runs count as recent"},
    "scored_runs": {"type": int, "help": "how many of the newest runs to score"},
    "top": {"type": int, "help": "how many diagnoses to list for each clinic"},
    "seed": {"type": int, "help": "decides which rows are picked"},
    "dataset": {"choices": DATASET_NAMES, "help": "the dataset to corrupt"},
    "fault": {"choices": list(ROW_FAULTS), "help": "the fault to inject"},
    "strategy": {"choices": list(STRATEGIES), "help": "what to do to the file"},
}


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Exit with `EXIT_USAGE`; a scheduler would mistake argparse's default of 2 for a validation failure."""
        self.print_usage(sys.stderr)
        self.exit(EXIT_USAGE, f"{self.prog}: error: {message}\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        return _run(spark, args)
    finally:
        remove_scratch(spark)


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    data_dir = args.data_dir
    if args.csv_dir:
        data_dir = new_scratch_path(spark, "landed")
        run_id = options.get("run_id")
        land_folder(
            spark,
            args.csv_dir,
            data_dir,
            None if run_id is None else [run_id],
            args.scheduled_at,
        )

    result = JOBS[args.job](spark, data_dir, **options)
    failure_filter = _FAILED_ROW_FILTERS.get(args.job)
    if failure_filter:
        result = materialize(result)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return (
        EXIT_RULES_FAILED
        if failure_filter and not result.where(failure_filter).isEmpty()
        else 0
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="gatehouse",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_input_arguments(subparser, reads_drop_folder=_reads_landed_files(job))
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=parameter.default,
                    **_OPTIONS[parameter.name],
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder instead",
        )
    return parser


def _reads_landed_files(job: Callable[..., DataFrame]) -> bool:
    if job in (batches.make_dirty_delivery, batches.rehearse_dirty_deliveries):
        return True
    return (
        inspect.getmodule(job) in (weekly, arrivals, landing)
        and job is not landing.land_drop_folder
    )


def _add_input_arguments(
    subparser: argparse.ArgumentParser, reads_drop_folder: bool
) -> None:
    subparser.set_defaults(csv_dir=None)
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="the folder of input tables")
    if reads_drop_folder:
        source_group.add_argument(
            "--csv-dir", help="a drop folder of CSV files, <run_id>/<dataset>*.csv"
        )
        subparser.add_argument(
            "--scheduled-at",
            type=datetime.fromisoformat,
            help="with --csv-dir: when the files were due; by default 06:00 UTC on the day in the run id",
        )
