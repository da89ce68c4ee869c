"""Named queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write reports or
persist tables use a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module
with equivalent DuckDB SQL for the queries with deterministic results; the tests compare the two.
"""
