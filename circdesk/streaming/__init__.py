"""Structured Streaming jobs: incremental loading of landing files and running reports."""
