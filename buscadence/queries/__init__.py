"""Predefined analytical queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries use the default
settings, apart from the ensemble sizes in :mod:`buscadence.queries.inputs`. A query that runs a job
writes to a new directory under ``spark.checkpoint.dir`` and reads the output back. Each ``*_sql`` module
holds DuckDB reference SQL for the corresponding query module, and the tests compare their results.
"""
