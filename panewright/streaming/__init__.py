"""Structured Streaming support: watermarks, sinks, cross-batch state and serving tables."""
