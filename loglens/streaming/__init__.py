"""Structured Streaming jobs over landed line tables.

Every stream reads newly landed parquet files, processes each micro-batch
with ``foreachBatch`` and keeps its progress in a checkpoint.  Sinks are
keyed by the micro-batch id, so a batch replayed after a failure or a
restart overwrites exactly what it wrote before: results are exactly once.
"""
