"""Structured Streaming jobs that keep tables current as feed rows arrive.

Each job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder and writes every micro-batch with an idempotent upsert, so
a stopped job resumes where it left off and a replayed micro-batch changes
nothing. Nothing is dropped for lateness: late rows simply update their key.
"""
