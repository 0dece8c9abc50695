"""Structured Streaming versions of the arrival loads."""
