"""Incremental jobs on Structured Streaming, restartable from their checkpoints.

Both jobs read new Parquet files from a folder as they land and add each micro-batch to a
table. A batch that is replayed after a failure adds the same rows again, which readers take once. Together with the checkpoint, which
fixes the files of every batch, a restart neither loses nor repeats rows.
"""
