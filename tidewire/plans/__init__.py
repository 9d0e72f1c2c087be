"""Runnable jobs: each function takes (spark, root) and returns a DataFrame.

`root` is a folder holding the tables as `<name>.parquet`. The jobs compose
the operators and sources of this package; reference SQL (DuckDB dialect, over
the same tables registered as views) sits beside the job it describes.
"""
