"""Structured Streaming jobs. Each resumes from its output directory and processes every record exactly once."""
