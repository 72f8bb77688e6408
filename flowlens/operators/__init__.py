"""Reusable DataFrame transformations for building jobs.

By default they assume that groups may be heavily skewed and that dimension tables may grow with the data.
When cardinality is known to be bounded, such as by the calendar or a code list, ``bounded=True`` selects the
cheaper plan: a plain window or a broadcast.
"""
