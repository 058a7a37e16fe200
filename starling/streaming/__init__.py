"""Structured Streaming versions of ingest, scoring and running aggregates.

Every stream writes through ``foreachBatch`` into one folder per micro-batch
id (overwritten if the batch is replayed) or through Spark's file sink, and
keeps its progress in a checkpoint folder. A query stopped at any point and
restarted with the same folders therefore neither loses nor doubles a row.
"""
