"""Readers and writers for tables, CSV files, databases and versioned outputs."""
