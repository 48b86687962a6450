"""Structured Streaming jobs: hourly event counts, and deal assignment as requests arrive."""
