"""Job entry points: functions that take ``(spark, data_dir, ...)`` and return a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Exports
and reports go to dated subfolders, while stored tables use fixed paths so later runs can update them incrementally.

Each module has a companion ``*_sql.py`` with equivalent DuckDB queries, which the tests use to verify job results.
"""
