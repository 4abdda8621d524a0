"""Incremental updates and compaction for stored tables."""
