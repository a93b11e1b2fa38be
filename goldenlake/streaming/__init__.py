"""Structured Streaming jobs. Progress lives in checkpoint folders, so a stopped job
restarted on the same folders resumes without losing or repeating input."""
