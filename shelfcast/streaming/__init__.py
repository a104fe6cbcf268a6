"""Structured Streaming jobs that update warehouse tables. Late data is never dropped."""
