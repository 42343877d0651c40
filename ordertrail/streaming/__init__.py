"""Structured Streaming jobs that read from a landing folder. Each can be stopped and restarted at any point."""
