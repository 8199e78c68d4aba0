"""Structured Streaming jobs and their run control."""
