"""Data quality assertions for staging views and marts, and profiling of the raw tables."""
