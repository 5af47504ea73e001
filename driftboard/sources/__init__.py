"""Schemas, readers and writers that encapsulate storage paths and formats."""
