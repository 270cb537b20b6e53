"""Structured Streaming jobs over the arriving transaction feed and raw line files."""
