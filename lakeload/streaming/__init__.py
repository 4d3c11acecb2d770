"""Structured Streaming jobs: feed ingestion, deduplicated landing and running counts.

Every sink here is a ``foreachBatch`` writer whose effect is keyed by batch
id or checked against what is already landed, so a batch replayed after a
restart changes nothing.
"""
