"""Spark jobs. Each is a function of `(spark, data_dir)` that returns its result as a DataFrame.

`data_dir` holds the input tables (see `gatehouse.sources.tables`). Jobs that write output accept a
`warehouse_dir` or `out_dir` keyword argument, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs that can process a single run accept a `run_id` keyword argument.
"""
