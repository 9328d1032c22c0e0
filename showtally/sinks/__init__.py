"""Idempotent table sinks: rerunning a job neither loses nor duplicates rows."""
