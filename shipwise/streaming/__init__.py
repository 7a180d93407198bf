"""Structured Streaming jobs that keep the order tables current as loads arrive."""
