"""Visitor flows: arrivals by year, world region, origin country and entry point."""
