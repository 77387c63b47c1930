"""Batch jobs and reports, with one package per domain.

Functions that take ``(spark, data_dir)`` are predefined queries over the stored input tables. Any
output they write goes to a new directory in the shared scratch space. To process your own data,
call the underlying functions, which take DataFrames and paths.
"""
