"""Structured Streaming jobs with checkpointed, idempotent outputs."""
