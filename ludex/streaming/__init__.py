"""Incremental collectors on Structured Streaming (file sources, ``foreachBatch`` sinks)."""
