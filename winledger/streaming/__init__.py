"""Streaming jobs that incrementally update stored tables as files and rows arrive.

These jobs accept arbitrarily late data, so watermarks cannot be used to evict state. Unbounded state is
therefore kept in the stored tables, where each micro-batch appends its changes or rewrites only the
affected partitions.
"""
