"""Data tests for built models and data quality profiling of the input."""
