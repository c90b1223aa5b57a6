"""martkit: warehouse loading and event processing on Spark.

The package turns raw exports, access logs, message streams and JSON feeds
into typed tables, a Data Vault, reporting marts and operational summaries.
Everything is expressed with DataFrames, Spark SQL and Structured Streaming:

* ``functions``  -- Column -> Column building blocks (keys, parsers, rounding)
* ``operators``  -- DataFrame -> DataFrame steps (staging, vault, marts, ...)
* ``sources``    -- readers and writers (tables, text tables, JDBC, sinks)
* ``plans``      -- whole jobs and the named queries built from them
* ``streaming``  -- the same jobs as restartable Structured Streaming queries
"""

__version__ = "0.1.0"
