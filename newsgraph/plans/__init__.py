"""Batch jobs that select, load, audit and maintain feed files."""
