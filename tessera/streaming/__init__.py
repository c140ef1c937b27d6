"""Structured Streaming jobs over the purchase feed and text exports."""
