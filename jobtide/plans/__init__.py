"""Batch jobs and reports, implemented as DataFrame transformations."""
