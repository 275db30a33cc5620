"""The standard study's jobs and reports with their default settings, each exposed as ``query(spark, data_dir)``.

``data_dir`` holds one ``<table>.parquet`` per source table. Queries write their output to a new folder under
the session's shared folder. Queries that depend on a study's settings take them as a third argument.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL,
which the tests use as the reference implementation.
"""
