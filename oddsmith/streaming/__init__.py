"""Streaming jobs that update the study's tables and models as data arrives.

Each job exposes ``start``, which returns the running query, and ``result``, which reads the output written so
far. No job uses a watermark, so late rows are never dropped. All writes are idempotent, so restarting a job
with the same output folder neither loses nor duplicates rows.
"""
