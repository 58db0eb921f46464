"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables declared in ``facetwise.sources.schemas`` as ``<name>.parquet``.
Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``; call
the job directly to choose the output location.
"""
