"""Structured Streaming jobs over arriving readings, upload lines and registry events."""
