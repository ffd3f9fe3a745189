"""Batch jobs that persist state between runs."""
