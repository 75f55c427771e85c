"""Streaming version of the pipeline, which processes Parquet files as they arrive in directories.

Each `start_` function returns its active queries. Functions that take `(spark, data_dir)` run one
stream over an entire data directory, write to a scratch warehouse and return the stored output.
"""
