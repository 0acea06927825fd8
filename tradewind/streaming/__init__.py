"""Structured Streaming queries over the message topic with checkpointed, idempotent sinks."""
