"""Batch jobs.

Functions that take ``(spark, data_dir)`` are predefined queries over a directory of Parquet tables (see
``blotter.sources.tables``) and write any output to a new scratch directory. The other functions and
classes take DataFrames and output locations, and are the ones to schedule in production.
"""
