"""Batch jobs that modify a warehouse. Each job is atomic."""
