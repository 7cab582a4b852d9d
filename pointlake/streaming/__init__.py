"""Structured Streaming jobs that keep results current as tiles, lines and files land.

Every job runs with a checkpoint folder (progress, and state for aggregations) and writes
through ``foreachBatch`` into a result folder whose writes are keyed by batch, so a batch
that is retried after a failure replaces its own output instead of adding to it.
"""
