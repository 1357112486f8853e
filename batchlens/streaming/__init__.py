"""Structured Streaming jobs over the courier status-event stream and newly landed files."""
