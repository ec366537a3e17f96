"""Structured Streaming jobs over a topic: landing, windowed counts, deduplication, running totals,
sessions and late-data handling."""

from tripline.streaming.ingest import drain, ingest_until_idle, start_ingest

__all__ = ["drain", "ingest_until_idle", "start_ingest"]
