"""Reading stored tables and raw files; writing CSV and JSON."""
