"""Tests that jobs are idempotent when tasks fail after finishing their work, including file writes, and are retried."""

import pytest
from pyspark import TaskContext

from gatehouse.llm import jobs
from gatehouse.scaling import storage
from tests.support import bag

JOBS = [
    jobs.repeated_passages,
    jobs.stored_tokens,
    jobs.near_duplicates,
    jobs.exact_copies,
    jobs.archived_pages,
]


def fail_first_task_attempts(spark, monkeypatch):
    """Make each task that maps or stores rows fail at the end of its first attempt.

    Return an accumulator that counts the retries.
    """
    dataframe_cls = type(spark.range(0))
    retry_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow
    original_store = storage._store

    def map_and_fail(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a loss made up for the test")
            retry_count.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_fail)
    monkeypatch.setattr(
        storage,
        "_store",
        lambda df, *args: original_store(map_and_fail(df, iter, df.schema), *args),
    )
    return retry_count


@pytest.mark.parametrize("job", JOBS)
def test_job_output_is_unchanged_by_task_retries(spark, sample_dir, monkeypatch, job):
    baseline = bag(job(spark, sample_dir))

    retry_count = fail_first_task_attempts(spark, monkeypatch)

    assert bag(job(spark, sample_dir)) == baseline
    assert retry_count.value > 0
