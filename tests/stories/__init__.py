"""Test scenarios for each source, with synthetic input rows in ``TABLES`` and hand-computed query results in ``EXPECTED``.

Each expected result pairs a comma-separated list of column expressions with their rows in ascending order.
"""
