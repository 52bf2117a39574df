"""Built-in jobs that run on a directory of vendor tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also take
``output_dir``; if it is omitted, they write to a new directory and do not resume a previous run. Each
``*_sql`` module holds the DuckDB reference queries that the tests compare its sibling module's jobs against.
"""
