"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The folder holds the tables defined in ``shelfcast.sources.parquet``. Queries that write tables use
a new subfolder of ``spark.checkpoint.dir``; call the underlying job to choose the output path. Each
module has a matching ``*_sql`` module with reference queries in plain DuckDB SQL for the tests.
"""
