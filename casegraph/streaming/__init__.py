"""Structured Streaming jobs that run the mappings continuously.

Every job takes streaming DataFrames and a store and returns the running query. By default it processes the available
data and stops; with ``interval`` it runs on a processing-time trigger. Either way it resumes from its checkpoint.
"""
