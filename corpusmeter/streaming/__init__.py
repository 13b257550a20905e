"""Structured Streaming jobs over the download log and the index pages.

Each job reads its log as a file stream, keeps its progress in a checkpoint
folder and writes a table that survives restarts: append-only outputs use
Spark's exactly-once file sink; tables updated in place are merged per
micro-batch by partition, so replaying a batch after a failure writes the
same rows again.
"""
