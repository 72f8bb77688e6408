"""Estimated metrics: sketches, forecasts, imputations and fitted models."""
