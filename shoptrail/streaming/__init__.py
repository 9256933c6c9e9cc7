"""Structured Streaming jobs. Each can run continuously or on a schedule, and resumes after a restart."""
