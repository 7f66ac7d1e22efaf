"""Batch jobs and reports.

Each module defines its logic as functions over DataFrames and stores, followed by entry points that
take `(spark, data_dir)` and run it on a directory of recorded tables. The matching module with a
`_sql` suffix computes the same results in DuckDB SQL as a cross-check.
"""
