"""Readers for tables, SQL queries and file directories."""
