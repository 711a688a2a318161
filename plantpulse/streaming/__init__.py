"""Structured Streaming versions of the ingest cycle and the live reports.

Every stream reads landed files with a declared schema and checkpoints its
progress, so a restart resumes after the last committed micro-batch.  Writes
made from ``foreachBatch`` replace the partitions of the batches (or the
micro-batch) they carry, so a replayed micro-batch leaves the same rows.
"""
