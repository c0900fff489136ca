"""Structured Streaming jobs that read from a landing directory and resume from checkpoints."""
