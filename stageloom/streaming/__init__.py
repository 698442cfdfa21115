"""Structured Streaming implementations of the jobs."""
