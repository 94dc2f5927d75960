"""Structured Streaming versions of the per-feed reports and of feed ingestion."""
