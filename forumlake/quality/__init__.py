"""Data quality checks and repairs for database-style integrity constraints."""
