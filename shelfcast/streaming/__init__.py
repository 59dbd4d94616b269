"""Structured Streaming jobs that incrementally update output tables as sales arrive.

Each job takes a streaming DataFrame and a ``ResultFolder`` and returns the started query. By
default it processes all available data and stops; with ``every="1 minute"`` it keeps running on a
processing-time trigger. When restarted on the same folder, it resumes from its checkpoint with
exactly-once semantics. Use ``outputs.read_output`` to read its tables.
"""
