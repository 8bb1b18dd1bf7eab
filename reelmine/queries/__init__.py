"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries write their output to a new directory under ``spark.checkpoint.dir``; use `reelmine.jobs`
and `reelmine.streaming` to choose the output path. A ``*_SQL`` constant next to a query is its
reference implementation in DuckDB SQL, used by the tests to verify results and not meant to scale.
"""
