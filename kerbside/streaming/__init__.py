"""Structured Streaming jobs that incrementally update tables as data lands.

The jobs that populate the stores and their summaries have no watermark, so captures are processed
even if they arrive days late. The jobs in ``fixes``, ``silence`` and ``reconciliation`` process
live data in time order and evict expired state. Every sink is idempotent, so restarting from a
checkpoint neither loses nor duplicates rows. ``every`` sets a job's trigger interval; by default
it processes all available data and stops.
"""
