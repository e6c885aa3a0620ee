"""Structured Streaming jobs: scoring, intake and windowed metrics.

Every job keeps its progress in a checkpoint folder and writes with an
exactly-once sink (the file sink's commit log, or per-batch partitions that
a replayed batch overwrites), so a stopped or failed query restarts where
it left off without losing or repeating rows.
"""
