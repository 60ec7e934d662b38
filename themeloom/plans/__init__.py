"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns a
DataFrame. Jobs that also write files take `out_dir`, which defaults to a new subdirectory of the
cluster's shared directory.
"""
