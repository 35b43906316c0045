"""Column expressions for cleaning, date arithmetic, post predicates and text analysis."""
