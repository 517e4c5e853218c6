"""Structured Streaming jobs that update warehouse tables and resume from checkpoints."""
