"""Readers and writers for tables, CSV files, text reports and streams."""
