"""Structured Streaming jobs. Each processes the data that has arrived since its last checkpoint, then stops."""
