"""Ingest dumps into the warehouse, a database or TSV files, and audit every line's outcome."""
