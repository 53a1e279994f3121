"""Incremental table updates with Structured Streaming.

Each stream processes the available data and then stops, so it can be scheduled at any interval.
Checkpoints are stored next to the output tables, and batch writes are idempotent, so a restart
neither loses nor duplicates records.
"""
