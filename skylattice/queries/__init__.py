"""Standard studies over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the tables defined in ``sources.schemas`` as ``<name>.parquet``. Keyword
arguments override a study's airports, cities and dates. Studies that write tables use a new
subdirectory of the shared checkpoint directory; to choose the output directory, use the functions
in ``jobs`` and ``streaming``.

The ``*_sql`` modules contain equivalent DuckDB queries, and the tests compare the results.
"""
