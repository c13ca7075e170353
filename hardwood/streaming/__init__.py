"""Structured Streaming jobs: incremental staging, live standings and scores."""
