"""Checkpointed incremental ingest."""
