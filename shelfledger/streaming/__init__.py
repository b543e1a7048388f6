"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Rows can arrive weeks late and must still be processed, which rules out watermarks. Without one, Spark's
state stores would hold the full history on the executors, with each hot key in a single task. These jobs
instead persist their state in Parquet tables next to the checkpoint, partitioned so that a micro-batch
reads only the data it can affect. All writes are idempotent.
"""
