"""Named queries: functions that take ``(spark, data_dir)`` and run one job on the input tables in ``data_dir``.

Jobs write their output to a new scratch folder under ``spark.checkpoint.dir``. Each module has a
companion ``_sql`` module of DuckDB reference queries, which define the exact results the tests expect.
"""
