"""Batch jobs that read, validate and publish tables."""
