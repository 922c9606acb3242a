"""Ready-to-run queries: preconfigured versions of the library's jobs and analyses.

Each query takes a Spark session and a data directory and returns a DataFrame. Any output is written
to a new directory under ``spark.checkpoint.dir``; call the underlying job to choose the path.
Where the result can be expressed in SQL, a ``<QUERY>_SQL`` constant holds the equivalent DuckDB
query, and the tests compare the two.
"""
