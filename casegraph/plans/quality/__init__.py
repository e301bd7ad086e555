"""Data quality checks and profiling to run before and after a load."""
