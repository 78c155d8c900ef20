"""Runnable jobs. Each takes a session and paths, and returns its result as a DataFrame.

``data_dir`` is a directory of the site's Parquet tables. Jobs write any output tables under
``out_dir``, by default a new directory under ``spark.checkpoint.dir``. A module ending in ``_sql``
holds DuckDB reference queries for its sibling module's jobs, which the tests use to verify results.
"""
