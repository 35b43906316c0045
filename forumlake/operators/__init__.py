"""Domain-independent relational and graph operators."""
