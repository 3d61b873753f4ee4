"""Structured Streaming jobs.

Every job stores its checkpoint and tables in ``output_dir`` and resumes from there. By default it processes
all available input and returns the stored result. Given an ``interval`` such as ``"5 seconds"``, it triggers
micro-batches at that interval until stopped.

A table may be a single file or a directory; ``recursiveFileLookup`` lets a file stream read either. Rows and files
may be in any order, but files added to a log later must continue each partition's offset sequence. Jobs that
depend on log order process a backlog with `logs.consume_log`, in batches of ``batch_records``.

Spark replays an interrupted micro-batch with the same ID, so every write here is idempotent. Appends overwrite
a per-batch directory. State that grows with the input is kept in Spark's state store; see `keyed`. Small state is
double-buffered in two directories: batch N reads slot ``(N - 1) % 2`` and overwrites slot ``N % 2``, so the previous
state is still intact on replay.
"""

# Batch size limits for processing a backlog, so that a failure requires reprocessing only one batch. Streams whose
# result does not depend on file order are limited by bytes, and the others by record count.
BATCH_BYTES = 2**40
BATCH_RECORDS = 100_000_000
