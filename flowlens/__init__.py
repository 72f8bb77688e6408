"""Visitor-flow and tourism-economy analytics on Apache Spark.

The package provides column expressions (``functions``), generic DataFrame transformations (``operators``),
readers and writers (``sources``), batch jobs (``plans``) and streaming jobs (``streaming``).
"""
