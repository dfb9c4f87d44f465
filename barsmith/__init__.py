"""barsmith: daily price-bar analytics on Apache Spark.

The package loads landed provider files into a stored bar table, keeps a
versioned history of corrections, derives technical indicators and signal
labels, builds one daily metrics table and runs data-quality checks. Every
transformation is a plain ``DataFrame -> DataFrame`` function so that Catalyst
plans the whole chain; I/O happens only at the edges (``sources``).

Layout:

* ``functions`` - column expressions (rounding, NULL-safe arithmetic, keys,
  distances, URL parts, buckets).
* ``sources`` - fixed-schema readers and table writers.
* ``operators`` - table-level operators: staging, indicators, the metrics
  table, ingest and upsert, correction history, checks, reshaping.
* ``plans`` - named end-to-end queries taking ``(spark, tables_dir)``.
* ``streaming`` - incremental application of landed files.
"""

__version__ = "0.1.0"
