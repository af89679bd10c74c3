"""Structured Streaming jobs: incremental loading and running counts over arriving documents."""
