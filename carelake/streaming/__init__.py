"""Structured Streaming jobs: bronze ingest, streamed silver tables and deduplication.

Every stream runs with ``trigger(availableNow=True)``: it reads everything
not yet committed in its checkpoint, writes it exactly once through the
file sink's own log, and stops.  Running it again reads only new files.
"""
