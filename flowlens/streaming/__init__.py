"""Structured Streaming jobs that incrementally update tables from Parquet file sources.

Arrival records can be years late and must still be counted, so there is no watermark. Totals are therefore not
held in streaming state, which could never be evicted. Each micro-batch is aggregated with the same plans as the
batch jobs and committed to an ``IncrementalTable`` under its batch id, so replays after a restart are idempotent.
Only deduplication, which has to track every record in any design, uses the state store.
"""
