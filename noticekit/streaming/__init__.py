"""Structured Streaming versions of the feeds and counters.

Each job reads a table folder as a file stream, keeps its progress in a checkpoint under
the shared folder and writes an output table that survives restarts: an exactly-once
file sink, or an append-only change log of upserted rows.
"""
