"""End-to-end queries. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

Beside some queries sits an SQL text that states the same result over the
same tables registered as views; the tests run it on DuckDB and compare.
"""
