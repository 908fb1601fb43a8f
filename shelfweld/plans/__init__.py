"""Batch jobs composed from the operators.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``; if it is omitted, they write to a new directory in the cluster's shared scratch space.

Each ``x_sql`` module holds the DuckDB reference queries for module ``x``. The tests compare the job
output against these queries.
"""
