"""Data sources and sinks: schema definitions, files, tables and shared scratch storage."""
