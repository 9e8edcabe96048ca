"""Structured Streaming jobs: state kept across micro-batches, checkpointed,
restartable, with replay-safe sinks."""
