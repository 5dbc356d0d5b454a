"""Predefined pipelines that run on a directory of the standard input tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output
also accept a ``target`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
Many plans have an equivalent DuckDB query in an adjacent ``.sql`` file; see ``statements``.
"""
