"""Batch jobs, grouped by subject area.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write also
take an ``output_dir``. A ``.sql`` file named after a job is an independent DuckDB reference
implementation; the tests compare the two results.
"""
