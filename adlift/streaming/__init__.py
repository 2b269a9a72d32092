"""Continuous loading of the exports with Structured Streaming."""
