"""Structured Streaming jobs. Each one checkpoints its progress and resumes without data loss or duplicates."""
