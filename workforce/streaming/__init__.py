"""Structured Streaming jobs that keep employee reports current as files arrive.

Files landed in an input folder are read by Spark's file source, which records
in the checkpoint which files each micro-batch took, so every file is read
exactly once across stops and restarts. Aggregates keep one state row per
group in the checkpoint's state store. After each micro-batch the complete
current result is published by overwriting a Parquet folder, which makes a
replayed batch harmless.
"""
