"""Declared schemas, table loading, CSV scans and sinks."""
