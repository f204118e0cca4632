"""Predefined pipelines that run the library on a directory of exported tables.

Every plan is a function ``(spark, data_dir) -> DataFrame``. Plans that use stored tables run the
production jobs in a scratch warehouse under ``spark.checkpoint.dir`` and return their output.
The ``sql`` directory holds DuckDB reference queries that the tests use to verify exact results.
"""
