"""Datasets for the dashboard charts: the map, rankings, mode bars and gender breakdown."""
