"""I/O for input tables, text and CSV files, persisted tables and scratch storage."""
