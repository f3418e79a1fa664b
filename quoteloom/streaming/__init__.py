"""Structured Streaming sinks that save feed batches into the market store."""
