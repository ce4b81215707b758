"""Predefined queries over a directory of Parquet tables named ``<table>.parquet``.

Every query takes ``(spark, data)`` and returns a DataFrame. Queries that write output use a new directory
under ``spark.checkpoint.dir``; call the job in :mod:`ordercast.plans` directly to choose the output path.
The ``*_sql`` modules provide equivalent DuckDB SQL as an independent check.
"""
