"""Composable ``DataFrame -> DataFrame`` jobs, grouped by subject.

Every operator on live quotes works per snapshot: ``snapshot_id`` is part of
each grouping, window and join key, so one call answers every snapshot,
commodity and state at once, and a single request is a filter on the result.
"""
