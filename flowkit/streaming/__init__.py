"""Structured Streaming: file sources, sinks, event-time windows and a runner for concurrent queries."""
