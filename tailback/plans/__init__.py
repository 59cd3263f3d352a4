"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write tables also take a ``target`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain reference implementations in plain DuckDB SQL,
which the tests compare the jobs against.
"""
