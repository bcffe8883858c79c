"""Structured Streaming jobs. Every job retains late data and resumes from its checkpoint.

Each ``start_*`` function takes streaming DataFrames and a trigger, and returns the running query. The corresponding
``stream_*`` job backfills that stream from the archived tables in a data directory and returns the final result.
"""
