"""Structured Streaming jobs that keep the lake and its monitoring tables up to date."""
