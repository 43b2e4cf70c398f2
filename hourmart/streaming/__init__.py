"""Structured Streaming jobs that keep the store current as provider files land."""
