"""Named queries over a directory of the facility's Parquet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write outputs use the directory
set in ``spark.ratioquant.outputDir``, or a temporary directory if it is unset. Where the result can be
expressed in SQL, a ``<NAME>_SQL`` constant next to the query holds the DuckDB reference query, and the
tests compare the two results.
"""
