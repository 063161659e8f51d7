"""Structured Streaming jobs: landed files in, keyed tables kept current.

Each job reads a landing folder with a declared schema, processes micro-batches
with ``foreachBatch`` and keeps its progress in a checkpoint folder, so a
restarted job resumes where it stopped. Writes are append-only and idempotent:
every batch appends what it learned, and the current table is the latest value
per key over everything appended, so replaying or re-running a batch changes
nothing and a late repair is applied whenever it lands (no watermark).
"""
