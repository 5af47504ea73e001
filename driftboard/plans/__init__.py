"""Predefined queries: each takes a SparkSession and a dataset directory and returns a DataFrame.

A plan connects the dataset's tables to operators, jobs and streams. It writes any output to a new
directory under the session's shared checkpoint directory, so plans are isolated from each other.
"""
