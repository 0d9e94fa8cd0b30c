"""General-purpose distributed operators with no baseball-specific logic."""
