"""Schemas, table loading and file sinks."""
