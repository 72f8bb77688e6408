"""Revisions to daily route totals, which arrive out of order and may contain duplicates."""
