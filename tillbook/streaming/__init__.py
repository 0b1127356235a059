"""Streaming jobs that process sync requests."""
