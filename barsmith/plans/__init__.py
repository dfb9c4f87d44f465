"""Named end-to-end queries.

Each query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the stored tables as ``<name>.parquet``, and returns a DataFrame. Queries
that must store results write them below the session's shared folder
(``spark.checkpoint.dir``), in a fresh folder per run, and return the stored
table. Module-level ``*_SQL`` constants state the same results in plain SQL
over the tables registered as views under their names; the test suite runs
them in DuckDB and compares.
"""
