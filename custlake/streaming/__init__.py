"""Structured Streaming forms of the event-feed and message jobs."""
