"""Traffic time series by route, entry point, origin or state."""
