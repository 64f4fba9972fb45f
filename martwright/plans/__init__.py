"""Batch jobs, organized by subject area.

In each package, ``queries`` holds the entry points that take a SparkSession and a dataset
directory. The other modules transform DataFrames, and the ``.sql`` files define equivalent queries.
"""
