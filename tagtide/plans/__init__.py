"""Predefined queries over a data directory containing the tables in ``tagtide.sources.tables``.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be
expressed in SQL, a ``*_SQL`` constant next to the function provides a simple DuckDB reference query,
which the tests compare with the Spark output.
"""
