"""railpulse: Spark-native analytics for transit departure-delay feeds.

The package turns staged polls of a departure feed and an advisory feed into
typed trip rows, classifies delays and computes the datasets behind a delay
dashboard, half-hourly reports, data-quality audits and streaming refreshes.

Layout:

- ``functions``  column expressions (parsing, classification, rounding, labels)
- ``sources``    readers, writers and schemas for snapshots, extracts and tables
- ``operators``  DataFrame -> DataFrame transformations (flatten, aggregate, rank, ...)
- ``plans``      end-to-end jobs and the per-query entry functions ``(spark, tables_dir)``
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
