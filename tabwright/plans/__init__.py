"""Batch jobs. Each takes a SparkSession and the directory containing its input tables, and returns a DataFrame.

Jobs that also produce reports, auxiliary tables or models write them to the ``output`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``. Where a job's result can be expressed in plain SQL, the matching
``_sql`` module provides a reference query that the tests compare the job against.
"""
