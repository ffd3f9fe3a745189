"""Readers and writers. Paths can be any URI that Spark supports."""
