"""Audit event transformations, from raw gzip objects to gold aggregates."""
