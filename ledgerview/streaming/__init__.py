"""Structured Streaming versions of landing, current state and activity jobs."""
