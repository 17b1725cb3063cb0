"""Batch jobs.

Each function taking `(spark, data_dir)` runs a job on the datasets in that directory and writes any
output under the shared directory. Each `*_sql` module contains the DuckDB reference queries for the
corresponding job module, which the tests use to verify the results.
"""
