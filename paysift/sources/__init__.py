"""Readers: typed tables, raw CSV text lines and CSV files."""
