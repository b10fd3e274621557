"""mandiflow: wholesale market-price analytics on Apache Spark.

The package turns saved live price boards and a price history file into
clean tables, ranks markets against state and national averages, builds
monthly price trends, prices whole tables of shipments after transport, and
summarises community activity in batch and with Structured Streaming.

Layout:

- ``sources``   readers with explicit schemas, the HTML page extractor, sinks
- ``functions`` column expressions shared by every operator
- ``operators`` composable ``DataFrame -> DataFrame`` jobs
- ``plans``     end-to-end queries that read a folder of tables
- ``streaming`` Structured Streaming jobs that keep results current
"""

__version__ = "0.1.0"
