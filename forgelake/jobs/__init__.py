"""Batch jobs that read source directories, apply the plans and write tables. Every job is safe to rerun."""
