"""Structured Streaming jobs.

Each `start_*` function first processes the available backlog. It then returns a streaming query
that triggers at an interval or, with `every=None`, one that has terminated. Each `stream_*` query
drains the feeds into a temporary warehouse and returns the result. State is stored in warehouse
tables rather than bounded by an event-time watermark, so late-arriving rows are never dropped.
"""
