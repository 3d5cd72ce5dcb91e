"""Predefined queries: functions that take ``(spark, data_dir)`` and read the platform's tables from that directory.

Queries that publish files write them to a new directory under ``spark.checkpoint.dir``. Modules
ending in ``_sql`` contain the equivalent DuckDB SQL, which the tests use as a reference.
"""
