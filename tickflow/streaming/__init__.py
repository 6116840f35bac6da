"""Structured Streaming jobs: message streams, checkpoints, restartable sinks."""
