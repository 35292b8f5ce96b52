"""Structured Streaming handlers that keep keyed tables current as input files land."""
