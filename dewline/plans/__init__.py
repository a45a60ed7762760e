"""Predefined jobs. Each takes a SparkSession and a fleet's data directory and returns a DataFrame.

Jobs that write data use a new directory under `spark.checkpoint.dir`. Each module has a matching
`<module>_sql` with equivalent DuckDB queries, which the tests use as the reference.
"""
