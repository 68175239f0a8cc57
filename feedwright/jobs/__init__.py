"""Named queries over a folder of Parquet tables.

Each query is a function ``(spark, folder) -> DataFrame`` that reads the tables it needs from
``folder/<table>.parquet`` and returns its result without collecting it. SQL files beside the
modules state the same results in DuckDB's dialect, for comparison in tests.
"""
