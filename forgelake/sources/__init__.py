"""Readers for landed files, bronze directories and flat exports, all with explicit schemas."""
