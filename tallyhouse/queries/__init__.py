"""Predefined queries. Each takes a SparkSession and the directory of the Parquet tables, and returns a DataFrame.

Queries run the operators and jobs with the values in ``parameters``. Any output is written to a new directory under
``spark.checkpoint.dir``; call the underlying job directly to use custom parameters or output directories.
"""
