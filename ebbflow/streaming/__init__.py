"""Structured Streaming jobs: admission with keyed state, incremental joins
of weighted changes, maintained revenue views, streaming ingest and reports.

Every job writes through checkpointed sinks or idempotent ``foreachBatch``
writers, so it restarts from its checkpoint without losing or repeating rows.
"""
