"""Continuous ingestion of landed files with Structured Streaming, and the versioned file store
that keeps each path's current version across micro-batches and restarts."""
