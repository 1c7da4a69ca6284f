"""Structured Streaming jobs over till events, topic messages, corrections and landing files."""
