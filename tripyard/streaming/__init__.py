"""Structured Streaming for ride messages: topics, event-time windows and restartable jobs."""
