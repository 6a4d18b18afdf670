"""Structured Streaming: watched-folder sources, event-time window aggregates and a runner
that drains a query into a table folder with its own checkpoint."""
