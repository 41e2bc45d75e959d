"""Readers and writers for tables, landing directories and CSV files."""
