"""Structured Streaming jobs that update the live tables as readings arrive.

Readings can arrive weeks late and must still be processed, so no job sets a watermark, which would drop them. Running
sums and per-minute deduplication state are kept on disk in Spark's RocksDB state store. Each micro-batch looks up only
its own keys and writes only the rows that changed.

Each job takes a `Plant` with streaming readings and returns a writer. The caller sets a trigger and starts the query.
"""
