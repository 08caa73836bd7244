"""Structured Streaming versions of the daily jobs; each processes what has landed and stops."""
