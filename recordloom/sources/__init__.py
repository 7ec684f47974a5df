"""Readers for keyed tables, cell logs, text files and database tables."""
