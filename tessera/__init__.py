"""tessera: customer-data jobs as composable PySpark DataFrame functions.

Sub-packages:

* ``sources``   -- table readers, landing-file readers and partitioned sinks.
* ``functions`` -- column expressions (money parsing, strict dates, hashing, keys).
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, joins,
  aggregation, windows, features, consent, privacy, quality, profiling, graphs,
  versioned masters, recommendation).
* ``plans``     -- the named jobs: each takes ``(spark, root)`` where ``root`` is a
  folder of Parquet tables, and returns a DataFrame.
* ``streaming`` -- incremental ingestion of landed files with Structured Streaming.
"""

__version__ = "0.1.0"
