"""Structured Streaming jobs that keep results current as files arrive.

Sources are folders into which table files land (``<table>*.parquet``); each
job takes the folder, a checkpoint location and an output folder below the
shared checkpoint directory. Sinks are exactly-once: either Spark's file
sink, whose commit log ignores files of failed attempts, or ``foreachBatch``
writes whose re-run after a failure repeats identical rows that the readers
resolve by maximum.
"""
