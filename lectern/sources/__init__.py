"""Readers for raw export tables and CSV export files."""
