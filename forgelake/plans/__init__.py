"""Data lake transformations, defined as DataFrame-to-DataFrame functions."""
