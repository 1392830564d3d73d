"""Structured Streaming helpers: restartable runs and versioned sinks."""
