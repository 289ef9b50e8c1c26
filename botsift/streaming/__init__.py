"""Structured Streaming jobs over landed posts and feed lines."""
