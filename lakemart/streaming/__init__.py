"""Structured Streaming jobs. Each resumes from its checkpoint, processes rows exactly once and keeps late data."""
