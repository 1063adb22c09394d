"""Structured Streaming jobs. Each processes the files not yet recorded in its checkpoint, then stops.

Events can arrive weeks late and must not be dropped, so these jobs do not use watermarks. State is stored in
tables that each micro-batch merges into idempotently, so replaying a batch produces the same rows.
"""
