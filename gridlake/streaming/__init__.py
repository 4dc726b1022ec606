"""Structured Streaming jobs that keep the lake tables current as files land."""
