"""Predefined jobs and reports over the music schema.

Each takes ``(spark, data_dir)`` and returns a DataFrame; see ``silthouse.music`` for the directory
layout. Jobs that write use a new directory under ``spark.checkpoint.dir``. Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use for expected results.
"""
