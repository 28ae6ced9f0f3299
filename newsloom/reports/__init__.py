"""Read-only analyses of stored news and its source feeds."""
