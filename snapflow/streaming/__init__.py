"""Structured Streaming jobs.

Each job takes source and target locations and runs on a recurring trigger, or until its input is
drained. Functions that take `(spark, data_dir)` replay a folder of recorded tables through a job.
The matching `_sql` module defines the expected final tables in DuckDB SQL as a cross-check.
"""
