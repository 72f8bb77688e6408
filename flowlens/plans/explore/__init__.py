"""Exploratory queries for analysts. Each answers one common question, usually with a single operator or function.

They are too short to need a separate transformation layer, so every public function here is a job.
"""
