"""Readers and writers for data outside the warehouse: dumps, snapshots, TSV and JDBC."""
