"""All jobs and reports exposed as functions of ``(spark, data_dir)``, where ``data_dir`` is a flat export.

Reports are query plans over the export. Jobs run end to end, write to a new warehouse under
``spark.checkpoint.dir``, and return the persisted rows. The ``sql`` directory contains DuckDB reference
implementations of most queries; the tests compare the Spark and DuckDB results.
"""
