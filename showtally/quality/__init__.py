"""Data quality checks, quality gates and input table audits."""
