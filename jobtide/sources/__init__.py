"""Data sources and sinks: tables, topics, chunk folders and shared storage."""
