"""Readers and writers for tables, landed files and scoring requests."""
