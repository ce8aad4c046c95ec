"""Structured Streaming versions of the incremental jobs.

Each job reads an archive as a file stream, keeps its progress in a checkpoint
folder under ``spark.checkpoint.dir`` and commits every micro-batch
idempotently, so a stopped job resumes from its last committed batch and a
replayed batch changes nothing.
"""
