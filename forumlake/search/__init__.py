"""English full-text search over comments, with and without a stored index."""
