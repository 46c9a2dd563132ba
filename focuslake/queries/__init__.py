"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of the product's tables.

A query that wraps a job runs it end to end in a scratch warehouse under ``spark.checkpoint.dir``
and returns the job's output. The input tables are never modified. To persist the results, run the
jobs in :mod:`focuslake.plans` against your own warehouse.
"""
