"""Structured Streaming jobs. Each job can be stopped and restarted using the same folder."""
