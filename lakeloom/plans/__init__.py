"""Ready-made jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds parquet tables named ``<table>.parquet``. Modules group the
jobs by area (sales, loads, keys, migration, lookups, workbooks); the ``*_SQL``
constants beside a job state the same result in SQL for DuckDB.
"""
