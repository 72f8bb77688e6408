"""The batch jobs, in one package per subject.

In each package, ``jobs`` holds the entry points. They take a session and a data folder, and do all reading,
writing and reporting. The other modules hold the calculations, from DataFrames to a DataFrame. ``sql`` states
the same results in plain SQL, which the tests hold the jobs against.
"""
