"""Runnable jobs: each applies the library to a directory of input tables and returns a DataFrame.

Every job is called as ``job(spark, data_dir)``. Jobs that write data also take ``out``, the output
directory. When rerun with the same ``out``, they resume from the state stored there; without
``out``, they start from scratch in a new directory under ``spark.checkpoint.dir``.

Each ``name_sql`` module holds DuckDB reference queries for module ``name``; the tests compare their
results.
"""
