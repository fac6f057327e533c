"""airlake: an air-quality sensor ingest and analysis engine on Spark.

Landed API responses (one row per HTTP response, body as JSON text) are turned
into a sensor catalog and typed hourly readings with DataFrame operations, then
staged, loaded into tables without duplicates, tracked in an append-only job
ledger, and reported on (coverage, gaps, quality, quota use).

Layout:

- ``airlake.sources``   reading the input tables, JSON page parsing, CSV and
  Parquet staging formats.
- ``airlake.functions`` column expressions shared by the operators.
- ``airlake.operators`` DataFrame -> DataFrame building blocks.
- ``airlake.plans``     whole jobs over a folder of tables, one function per job,
  each taking ``(spark, root)`` and returning a DataFrame.
- ``airlake.streaming`` Structured Streaming versions of ingest and reports.
"""

__version__ = "0.1.0"
