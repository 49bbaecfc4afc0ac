"""Batch jobs and reports, grouped by subject.

Functions named with a verb operate on DataFrames or stores supplied by the caller. Functions that
take ``(spark, data_dir)`` are query entry points: they run the same logic on a directory of tables.
Queries that publish output write it to their ``workspace``, or to a new one if none is given.
"""
