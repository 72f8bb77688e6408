"""Ingestion and export: load and validate source files, and store or export arrival records."""
