"""Structured Streaming versions of the ingest and of the live reports.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Reports keep only small per-day, per-week or
per-category aggregates as streaming state (no watermark, so late rows are
never dropped) and rewrite their result table from that state after each
micro-batch. Sinks that append rows skip keys already written, so a
micro-batch replayed after a failure adds nothing.
"""
