"""Structured Streaming jobs. Each persists its state in one directory and recovers on restart."""
