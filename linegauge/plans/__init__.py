"""Batch jobs that read from a source, apply operators and write the results."""
