"""Structured Streaming versions of the venue, cinema-summary and newest-file jobs."""
