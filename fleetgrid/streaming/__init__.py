"""Structured Streaming jobs: the analytics as checkpointed, restartable queries."""
