"""Jobs that read from one location and publish to another. Each is safe to rerun after an interruption."""
