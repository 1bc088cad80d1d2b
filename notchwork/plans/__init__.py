"""Ready-to-run jobs.

Each job takes a SparkSession and the input data directory and returns a DataFrame. Jobs that write
also take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds DuckDB reference queries for the matching job module, and the tests
compare the results of the two.
"""
