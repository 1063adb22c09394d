"""Spark SQL expression builders for strings, timestamps, measures and typed JSON fields."""
