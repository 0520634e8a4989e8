"""Batch jobs, with one package per data domain.

Each package's modules transform DataFrames or write them to a given path. Its `queries` module
exposes each job as a function of `(spark, data_dir)` that reads from a directory of input tables.
"""
