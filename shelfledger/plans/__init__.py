"""Batch jobs, grouped by domain.

Each job is a function that takes a Spark session and the source table directory. It composes
transformations that take and return DataFrames and can also be used on their own.
"""
