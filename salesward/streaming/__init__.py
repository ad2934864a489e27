"""Continuous ingestion of feed files and incrementally maintained facts."""
