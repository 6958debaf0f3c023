"""Structured Streaming jobs over file sources. Each resumes after a restart without data loss or duplicates."""
