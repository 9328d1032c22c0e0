"""Incremental loads, merges and file maintenance for the tables derived from sessions."""
