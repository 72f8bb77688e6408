"""Resumable full refresh of all published tables."""
