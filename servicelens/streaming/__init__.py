"""Incremental maintenance of the harmonised tables with Structured Streaming."""
