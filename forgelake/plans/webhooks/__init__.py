"""Webhook delivery transformations, from raw requests to gold aggregates."""
