"""Readers for the input tables and delivered files, and writers for published and stored results."""
