"""Predefined queries over a folder of retail tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files
use a new location under the shared folder configured by ``spark.checkpoint.dir``. Each query
module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
