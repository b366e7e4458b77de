"""Structured Streaming jobs: incremental landing of raw files."""
