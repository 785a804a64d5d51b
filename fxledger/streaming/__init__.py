"""Structured Streaming versions of the stateful jobs.

Each stream reads a landing folder of Parquet files, processes what is
available (``availableNow``) and stops; its checkpoint folder records which
files were processed, so running it again later resumes exactly where it
stopped.  Results are written with idempotent upserts, so a micro-batch
replayed after a failure changes nothing twice.
"""
