"""Structured Streaming jobs: incremental ingest, watermarked windows, streaming merges.

Every stream keeps a checkpoint, so a restart resumes where it stopped and
never handles a file or emits a window twice.  ``trigger(availableNow=True)``
processes whatever is available and stops, which suits scheduled runs.
"""
