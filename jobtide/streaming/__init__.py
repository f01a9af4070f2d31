"""Structured Streaming jobs. Each one checkpoints its progress and resumes from there."""
